import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from callyield.llm import corpus, cube, queries
from callyield.llm.mixing import Recipe, mix, plan_mix, weights_by_name
from tests.llm.corpora import collect_row_counts, make_documents_df, make_edge_case_rows


def count_tokens(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if allocations[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped[source]


def validate_and_group_by_source(plan, rows) -> dict:
    """Validate the plan's sizes, targets and copy-count bounds, then group its rows by source."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, count_tokens(text)) for doc_id, text, _ in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / (row.source_size or 1)) < 1
        by_source[row.source].append(row)
    return by_source


def test_query_meets_token_target_for_each_source(spark, sample_dir, sample_rows):
    plan = queries.source_mix(spark, sample_dir).collect()
    for group in validate_and_group_by_source(plan, sample_rows).values():
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.005
        )


def test_multi_block_sampling_is_balanced_and_independent_of_partitioning(spark):
    rng = Random(0)
    sample_source = lambda: rng.choice(
        ["B"] * 3 + ["a", "a", "é", "😀", "\uffff", None]
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), sample_source())
        for doc_id in range(3_000)
    ]
    docs = make_documents_df(spark, rows)
    plan, repartitioned_plan = (
        plan_mix(docs.repartition(n), queries.RECIPE, 32).collect() for n in (2, 5)
    )
    assert Counter(plan) == Counter(repartitioned_plan)
    for group in validate_and_group_by_source(plan, rows).values():
        rate = group[0].target / group[0].source_size
        assert sum(row.size * row.copies for row in group) == pytest.approx(
            group[0].target, rel=0.005
        )
        assert sum(row.copies for row in group) == pytest.approx(
            rate * len(group), abs=2
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (*row, [None, "", "a"][i % 3]) for i, row in enumerate(make_edge_case_rows())
    ]
    rows += [(50, None, "blank"), (51, "x y", "twins"), (51, "x y", "twins")]
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, queries.RECIPE).collect()
    validate_and_group_by_source(plan, rows)
    mixed_df = mix(docs, queries.RECIPE)
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert collect_row_counts(mixed_df, "doc_id", "source") == Counter(expected)
    assert plan_mix(make_documents_df(spark, []), queries.RECIPE).isEmpty()


def test_named_weights_respect_max_repeats_when_volume_is_unreachable(spark):
    docs = make_documents_df(
        spark, [(1, "a b", "web"), (2, "a b c", None), (3, "a", "spam")]
    )
    recipe = Recipe(weights_by_name({"web": 1, None: 9}), volume=10, max_repeats=3)
    expected = [(1, 6.0, 3), (2, 9.0, 3), (3, 0.0, 0)]
    assert collect_row_counts(
        plan_mix(docs, recipe), "doc_id", "target", "copies"
    ) == Counter(expected)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = Random(0)
    sizes = sorted(
        (rng.choice([0, 5, 5, 5, 20, 90, 400]) for _ in range(20)), reverse=True
    )
    probabilities = [rng.random() for _ in sizes]
    samples = np.array(
        [cube.run_flight_phase(sizes, probabilities, rng) for _ in range(4_000)]
    )
    assert samples @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert samples.sum(axis=1) == pytest.approx(sum(probabilities))
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.03)


def test_repeat_rows_shuffles_documents_once(spark, sample_dir, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = queries.table(spark, sample_dir, "documents")
    counts_df = spark.createDataFrame(
        [], "doc_id bigint, variant bigint, copies bigint"
    )
    corpus.repeat_rows(docs, counts_df, corpus.variant_hash()).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
