import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callyield.llm import queries, spans
from callyield.llm.fitting import BoostedTrees
from callyield.llm.pii import (
    find_pii,
    fit_pii_model,
    fit_synthetic_model,
    lowest_threshold,
)
from callyield.llm.pii_candidates import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    base_spans,
    candidate_spans,
)
from callyield.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import collect_row_counts, make_documents_df, make_edge_case_rows

# All PII in this file is synthetic test data.
EXTRA_REDACTION_CASES = {
    "You can reach Sam on (415) 555-0134 after six.": "You can reach Sam on [phone] after six.",
    "Please call 555-0188 today": "Please call [phone] today",
    "Send it to sam [at] example [dot] org please": "Send it to [email] please",
    "Her SSN is 078-05-1120.": "Her SSN is [national_id].",
    "Transfer to GB82 WEST 1234 5698 7654 32 by Friday": "Transfer to [iban] by Friday",
    "Login from 2001:db8::8a2e:370:7334 failed": "Login from [ip] failed",
    "Pay with 4111.1111.1111.1111 now": "Pay with [card] now",
    "😀 sam@example.com, +1 (415) 555-0134; 192.0.2.7": "😀 [email], [phone]; [ip]",
}
TEXTS_WITHOUT_PII = [
    "Released on 2021-03-04 at 12:30:45 as version 10.2.19041.1 under CC BY-NC 4.0.",
    "Order 5550188 cost 1 250 000 euros, ISBN 978-3-16-148410-0, pages 1021-1034.",
    "Look at example.com or at std::vector, and buy three @ 1.30 each.",
    "The digest 0b96a8c8d79c4a5085c919698889f59b and the number 4111111111111112 differ.",
]


def is_luhn_valid(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def reference_spans(text: str | None) -> list[tuple[int, int, str]]:
    digits = lambda value: re.sub("[^0-9]", "", value)
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 14 <= len(digits(x)) <= 19 and is_luhn_valid(digits(x)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def format_spans(pii_spans) -> str:
    sorted_spans = sorted(pii_spans, key=lambda span: span[0])
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted_spans)


@pytest.fixture(scope="module")
def model(spark):
    return fit_synthetic_model(spark)


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a@.+-( é0", "b.c", "1.2", ".255", "256", "4111", "1111" * 3])
    )
)
def test_base_spans_match_reference_regexes(fragments):
    assert list(base_spans("".join(fragments))) == reference_spans("".join(fragments))


def test_query_returns_all_base_spans_without_false_positives(
    spark, sample_dir, sample_rows
):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    assert len(results_by_id) == len(sample_rows)
    for doc_id, text, _ in sample_rows:
        expected = format_spans(reference_spans(text))
        assert results_by_id[doc_id][1:5] == tuple(map(expected.count, BASE_KINDS))
        assert (
            results_by_id[doc_id].base_sha256
            == hashlib.sha256(expected.encode()).hexdigest()
        )
        assert results_by_id[doc_id].spans == expected


def test_model_redacts_additional_formats_and_ignores_non_pii(spark, model):
    expected = EXTRA_REDACTION_CASES | {
        text: text for text in [*TEXTS_WITHOUT_PII, None]
    }
    result_df = find_pii(make_documents_df(spark, enumerate(expected)), model)
    redacted_df = result_df.select(
        "text", spans.redact_spans(F.col("text"), F.col("spans"))
    )
    assert dict(redacted_df.collect()) == expected


def test_model_is_accurate_on_held_out_examples(spark):
    examples_df = generate_synthetic_examples(spark, 6_000).withColumn(
        "unseen", F.hash("text") % 4 == 0
    )
    model = fit_pii_model(examples_df.filter("NOT unseen"))
    predictions = find_pii(
        examples_df.filter("unseen").withColumn("truth", F.col("spans")), model
    ).collect()
    assert np.mean([row.spans == row.truth for row in predictions]) > 0.96


def test_handles_edge_case_rows_and_pathological_regex_inputs(spark, model):
    pathological_texts = [
        fragment * 200_000 for fragment in ("a", "1", "1 ", "1.", "+", "a.")
    ]
    rows = [(*row, "") for row in make_edge_case_rows()]
    for text in pathological_texts:
        ip_spans = (
            [(start, start + 7, "ip") for start in range(0, len(text), 8)]
            if text[:2] == "1."
            else []
        )
        email_span = (len(text) + 2, len(text) + 7, "email")
        rows.append((30, f"{text}; a@b.c", format_spans([*ip_spans, email_span])))
    result_df = find_pii(make_documents_df(spark, [row[:2] for row in rows]), model)
    result_df = result_df.select("doc_id", spans.as_text(F.col("spans")))
    assert collect_row_counts(result_df.toDF("doc_id", "spans")) == Counter(
        (doc_id, expected) for doc_id, _, expected in rows
    )
    assert find_pii(make_documents_df(spark, []), model).isEmpty()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)
    trees = BoostedTrees.fit(features[:2_000], labels[:2_000])
    assert np.mean((trees.margins(features[2_000:]) > 0) == labels[2_000:]) > 0.95


def test_selects_lowest_threshold_meeting_target_precision():
    probabilities = np.array([0.55, 0.65, 0.75, 0.85, 0.95])
    labels = np.array([0, 0, 1, 1, 1])
    thresholds = [
        lowest_threshold(probabilities, labels, precision)
        for precision in (0.6, 0.75, 1)
    ]
    assert thresholds == [0.5, 0.56, 0.66]


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from("sam|é|fe|-|.|:| |\n| at | AT |(at)| dot |[dot]|@|7".split("|"))
    )
)
@example(["contact: jane at example.com"])
@example(["jane AT bücher.example"])
@example(["abcd:ef:ab:cd:ef:ab:cd:ef"])
def test_prefilter_has_no_false_negatives(fragments):
    text = "".join(fragments)
    if [*base_spans(text), *candidate_spans(text)]:
        assert pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()
