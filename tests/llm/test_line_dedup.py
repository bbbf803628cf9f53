import hashlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from callyield.llm import corpus, line_dedup, queries
from callyield.llm.bloom import build_duplicate_filter
from callyield.llm.line_dedup import (
    FILTER_BROADCAST_BYTES,
    drop_shared_lines,
    find_candidate_lines,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    ascii_lower,
    make_edge_case_rows,
    prose,
    min_non_null,
)

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "broadcast_bytes", [FILTER_BROADCAST_BYTES, -1]
)


def brute_force(rows) -> list[tuple]:
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[key(line)].add(doc_id)
    results = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained = [
            raw
            for raw in lines
            if len(key(raw)) < 10 or min_non_null(doc_ids_by_line[key(raw)]) == doc_id
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(retained), "\n".join(retained))
        )
    return results


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(*fields, digest(text)) for *fields, text in brute_force(sample_rows)]
    result_df = queries.shared_lines(spark, sample_dir)
    assert collect_row_counts(result_df) == Counter(expected)
    assert_matches_sql(result_df, queries.SHARED_LINES_SQL, sample_dir)


@WITH_AND_WITHOUT_BROADCAST
def test_handles_edge_case_rows_and_high_frequency_line(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "HASHES_PER_SHARD", 500)
    unicode_text = (
        "😀12345678\n😀123456789\n\nÉlan vital ici\n\u00a0padded with no-break\n"
    )
    rows = [
        *make_edge_case_rows(),
        (20, unicode_text),
        (21, unicode_text.lower().replace("\u00a0", " ")),
    ]
    rows += [
        (i, f"own line {i}\nAccept all cookies\nown line {i}") for i in range(30, 230)
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_shared_lines(docs, broadcast_bytes=broadcast_bytes)
    assert sorted(deduped_df.columns) == sorted(docs.columns)
    assert collect_row_counts(
        deduped_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == Counter(brute_force(rows))


@WITH_AND_WITHOUT_BROADCAST
def test_empty_table(spark, broadcast_bytes):
    assert drop_shared_lines(
        make_documents_df(spark, []), broadcast_bytes=broadcast_bytes
    ).isEmpty()


@WITH_AND_WITHOUT_BROADCAST
def test_candidate_lines_have_few_false_positives(spark, broadcast_bytes):
    rng = Random(2)
    rows = [
        (doc_id, "\n".join(prose(rng, 8) for _ in range(20))) for doc_id in range(200)
    ]
    texts_df = make_documents_df(spark, [*rows, (200, rows[0][1])]).select(
        "doc_id", corpus.variant_hash(), "text"
    )
    assert 40 <= find_candidate_lines(texts_df, 10, broadcast_bytes).count() < 80


def test_duplicate_filter_is_compact_and_has_no_false_negatives():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    duplicate_filter = build_duplicate_filter(np.concatenate([hashes, hashes[:5_000]]))
    assert duplicate_filter.may_contain(hashes[:5_000]).all()
    assert duplicate_filter.may_contain(hashes[5_000:]).mean() < 0.005
    assert len(duplicate_filter.cells) < 4 * 5_000
