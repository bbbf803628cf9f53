from collections import Counter

import pytest

import corpus_pipeline
from callyield.llm import queries
from callyield.storage.scratch import materialize
from tests.llm import test_line_dedup, test_simhash
from tests.llm.corpora import collect_row_counts, make_documents_df, make_edge_case_rows


def run_all_stages(spark, docs, data_dir) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    assert all(tuple(df.columns) == corpus_pipeline.COLUMNS for df in results[:-1])
    return results


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    docs = queries.table(spark, sample_dir, "documents")
    clean_df, line_deduped_df, deduped_df, mixed_df, packed_df = run_all_stages(
        spark, docs, sample_dir
    )

    toxic_df = queries.toxicity_scores(spark, sample_dir).filter("predicted = 1")
    assert (
        collect_row_counts(clean_df)
        == collect_row_counts(docs.join(toxic_df, "doc_id", "left_anti"))
        != collect_row_counts(docs)
    )

    reference_rows = test_line_dedup.brute_force(clean_df.collect())
    expected = Counter(
        (doc_id, text, len(text)) for doc_id, _, _, text in reference_rows
    )
    assert collect_row_counts(line_deduped_df, "doc_id", "text", "n_chars") == expected

    component_ids = {
        component_id
        for *_, component_id in test_simhash.brute_force(line_deduped_df.collect())
    }
    assert collect_row_counts(deduped_df) == Counter(
        row for row in collect_row_counts(line_deduped_df) if row[0] in component_ids
    )

    count_words = lambda df: sum(len(row.text.split()) for row in df.collect())
    assert (
        set(collect_row_counts(mixed_df)) <= set(collect_row_counts(deduped_df))
        and max(collect_row_counts(mixed_df).values()) == 2
    )
    assert count_words(mixed_df) == pytest.approx(
        1.5 * count_words(deduped_df), rel=0.002
    )

    assert collect_row_counts(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_row_counts(mixed_df, "doc_id")
    assert collect_row_counts(
        corpus_pipeline.run(spark, sample_dir)
    ) == collect_row_counts(packed_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, sample_dir, name, stage):
    result_df = stage(
        spark, make_documents_df(spark, make_edge_case_rows()), sample_dir
    )
    ids = collect_row_counts(result_df, "doc_id")
    input_ids = Counter((doc_id,) for doc_id, _ in make_edge_case_rows())
    if name in ("toxicity", "line_dedup"):
        assert ids == input_ids
    elif name == "simhash_near_dedup":
        assert (ids[1,], ids[2,], ids[4,], ids[5,], ids[11,], ids[12,]) == (
            1,
            0,
            1,
            0,
            1,
            2,
        )
    elif name == "source_mixing":
        assert input_ids <= ids <= input_ids + input_ids
    else:
        assert collect_row_counts(result_df.filter("piece = 0"), "doc_id") == input_ids


def test_empty_input_produces_empty_output(spark, sample_dir):
    results = run_all_stages(spark, make_documents_df(spark, []), sample_dir)
    assert all(df.isEmpty() for df in results)
