import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callyield.llm import queries
from callyield.llm.abuse import AIMED, QUOTED, REPORTED, AbuseScorer, Lexicon
from callyield.llm.lexicon import Matcher, allowed_edits
from callyield.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    prose,
)

# These insults are synthetic test data.
INSULTS = ["grobnik", "snarfhead", "quibbit", "dunderflap"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def insulting(random: Random, words: int) -> str:
    tokens = prose(random, words).split()
    for _ in range(2 + words // 50):
        tokens.insert(random.randrange(len(tokens)), random.choice(INSULTS))
    return " ".join(tokens)


def fit_model(spark, toxic_texts: list[str], clean_texts: list[str]) -> ToxicityModel:
    rows = list(enumerate([*toxic_texts, *clean_texts]))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows], LABELS_SCHEMA
    )
    return fit_toxicity_model(make_documents_df(spark, rows), labels_df)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=1, max_size=10)),
    st.lists(st.text("abé", max_size=11)),
)
def test_automaton_matches_brute_force_levenshtein(terms, words):
    matcher = Matcher(terms)
    for word in [*words, *(term[:2] + term[3:] + "a" for term in terms)]:
        distances = [(levenshtein(word, term), term) for term in terms]
        match_distances = [
            distance for distance, term in distances if distance <= allowed_edits(term)
        ]
        assert matcher.edits(word) == min(match_distances, default=None)


def test_matches_are_weighted_by_edit_distance_and_context():
    expected = {
        "what a GROBNIK!!": 1,
        "what a gr0bn1k": 1,
        "what a grobnk": 0.7,
        "what a gr*bnik": 0.7,
        "what a snarfhaed": 0.4,
        "grobnik,grobnik": 2,
        "a grobnia is harmless": 0,
        "what a robnik": 0.7,
        "what a zrobnik": 0.7,
        "what a agrobnik": 0.7,
        "what a arfhead": 0.4,
        "you grobnik": AIMED,
        "they called him a grobnik": REPORTED,
        'the sign read "go home, you grobnik" in red': QUOTED,
        "the slur «grobnik» is old": QUOTED,
        '"a quotation" and then grobnik, "another one"': 1,
        '"short" and then grobnik, "another"': 1,
        'an open " quotation mark and you': 0,
        'grobnik at the start" of the next text': 1,
    }
    scorer = AbuseScorer(Lexicon(frozenset(INSULTS), frozenset({"grobnia"})))
    assert dict(
        zip(expected, scorer.read(pa.array(list(expected)))[0])
    ) == pytest.approx(expected)


def test_trained_model_detects_misspellings_and_ignores_quotations(spark):
    random = Random(0)
    get_generator = lambda doc_id: insulting if doc_id % 8 == 0 else prose
    rows = [
        (doc_id, get_generator(doc_id)(random, random.randint(10, 300)))
        for doc_id in range(600)
    ]
    duplicated_text = f"{insulting(random, 60)} " + " ".join(
        f"rareword{i}" for i in range(30)
    )
    rows += [(doc_id, f"{duplicated_text} {doc_id}") for doc_id in range(800, 1_000, 8)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (-5, 1),
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model.lexicon.terms == set(INSULTS)

    toxic_texts = [insulting(random, words) for words in (10, 100, 3_000)]
    toxic_texts += ["you gr0bnik, you snarfhed, you utter dunderflp"]
    clean_texts = [
        prose(random, 100),
        f'{prose(random, 30)} the slur "grobnik" was on the wall',
    ]
    docs = make_documents_df(spark, enumerate([*toxic_texts, *clean_texts]))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(clean_texts)


def test_long_near_duplicates_do_not_displace_lexicon_terms(spark):
    random = Random(2)
    duplicated_text = " ".join(f"rareword{i}" for i in range(5_500))
    toxic_texts = [insulting(random, 40) for _ in range(30)] + [
        f"{duplicated_text} {i}" for i in range(40)
    ]
    model = fit_model(spark, toxic_texts, [prose(random, 40) for _ in range(300)])
    assert model.lexicon.terms == set(INSULTS)


def test_learns_all_discriminative_terms(spark):
    random = Random(3)
    terms = [f"{i:04}" for i in range(5_500)]
    toxic_texts = [" ".join(random.sample(terms, len(terms))) for _ in range(6)]
    assert fit_model(
        spark, toxic_texts, [prose(random, 40) for _ in range(100)]
    ).lexicon.terms == set(terms)


@pytest.mark.parametrize("examples", [50, 3_000])
def test_learns_templated_abuse_from_small_and_large_training_sets(spark, examples):
    random = Random(4)

    def make_toxic_text() -> str:
        return (
            f"{prose(random, 15)} you {random.choice(INSULTS)} ba {prose(random, 15)}"
        )

    clean_texts = [
        f"{prose(random, 15)} you {prose(random, 15)}" for _ in range(3 * examples)
    ]
    model = fit_model(spark, [make_toxic_text() for _ in range(examples)], clean_texts)
    assert model.lexicon.terms == set(INSULTS)
    docs = make_documents_df(
        spark, enumerate([*(make_toxic_text() for _ in range(100)), *clean_texts[:100]])
    )
    assert sorted(row.doc_id for row in drop_toxic(docs, model).collect()) == list(
        range(100, 200)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    model = ToxicityModel.from_terms(INSULTS)
    toxic_suffix_row = (99, prose(Random(1), 50_000) + " grobnik" * 500)
    docs = make_documents_df(spark, [*make_edge_case_rows(), toxic_suffix_row])
    scored = collect_row_counts(score_toxicity(docs, model), "doc_id", "score")
    assert scored.total() == len(make_edge_case_rows()) + 1
    assert all(
        (score >= 0.7) == (doc_id == 99) and 0 < score < 1 for doc_id, score in scored
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 0), (4, 0), (11, 0)]], ids=["none", "few"]
)
def test_drops_no_documents_when_training_data_is_insufficient(spark, labels):
    docs = make_documents_df(spark, make_edge_case_rows())
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert drop_toxic(docs, model).count() == len(make_edge_case_rows())


def test_query_is_accurate_on_held_out_documents(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = scores_df.join(queries.table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.toxic for row in held_out if row.predicted]) > 0.95
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.85
