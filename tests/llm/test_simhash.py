import re
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from callyield.llm import hamming, queries
from callyield.llm.simhash import drop_near_duplicates, simhash_groups
from callyield.storage.scratch import materialize
from tests.llm.corpora import (
    collect_row_counts,
    find_connected_components,
    make_documents_df,
    ascii_lower,
    make_edge_case_rows,
    prose,
    min_non_null,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def brute_force(rows) -> list[tuple]:
    codes = [reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        len(rows), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2
    )
    return [
        (row[0], code, min_non_null(rows[member][0] for member in component))
        for row, code, component in zip(rows, codes, components)
    ]


def to_signed_int64(code: int) -> int:
    return code - (code >> 63 << 64)


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{code:016x}", component_id)
        for doc_id, code, component_id in brute_force(sample_rows)
    ]
    assert collect_row_counts(
        queries.simhash_near_duplicates(spark, sample_dir)
    ) == Counter(expected)


def test_handles_edge_case_rows_and_transitive_near_duplicates(spark):
    rng = Random(1)
    words = prose(rng, 600).split()
    rows = make_edge_case_rows()
    for doc_id in range(100, 140):
        words[rng.randrange(len(words))] = "edited"
        rows.append((doc_id, " ".join(words)))
    expected = [
        (doc_id, to_signed_int64(code), component_id)
        for doc_id, code, component_id in brute_force(rows)
    ]
    result_df = simhash_groups(make_documents_df(spark, rows))
    assert collect_row_counts(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == Counter(expected)
    assert len({row[2] for row in expected[-40:]}) < len(
        {row[1] for row in expected[-40:]}
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (None, "a b c"),
        (None, "x y"),
        (7, None),
    ]
    docs = make_documents_df(spark, [*rows, (None, "x y"), (None, "p q"), (9, "")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(2, "A  b c"), (None, "x y"), (None, "p q"), (7, None)]
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_table(spark):
    assert simhash_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 4096), (2, 4096), (2, 20), (3, 4096)]
)
def test_hamming_search_finds_all_pairs_in_skewed_codes(spark, distance, crowd):
    rng = Random(distance)
    centres = [rng.getrandbits(64) | (2**24 - 1) for _ in range(60)] + [2**64 - 1] * 30
    make_flip_mask = lambda: sum(
        1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))
    )
    codes = sorted(
        {to_signed_int64(rng.choice(centres) ^ make_flip_mask()) for _ in range(700)}
    )
    codes_df = materialize(spark.createDataFrame(zip(codes), "code bigint"))
    expected = {
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(collect_row_counts(hamming.find_close_pairs(codes_df, distance, crowd)))
        == expected
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 200)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for code_index in range(200):
        optimal = min(
            allocations,
            key=lambda allocation: costs[range(3), allocation, code_index].sum(),
        )
        assert tuple(thresholds[:, code_index] + 1) == optimal


def test_threshold_allocation_skips_constant_bit_partition(spark):
    codes = np.random.default_rng(1).integers(0, 2**31, 30_000) << 32
    codes_df = spark.createDataFrame(zip(codes.tolist()), "code bigint")
    estimator = hamming.CandidateEstimator.fit(
        codes_df, len(codes), [range(32), range(32, 64)], 2
    )
    assert set(map(tuple, hamming.allocate_thresholds(estimator.costs(codes)).T)) == {
        (-1, 2)
    }


def test_bit_partitions_group_correlated_bits_and_widen_with_corpus_size():
    correlated_bits = list(range(1, 64, 4))
    correlation = np.eye(64)
    correlation[np.ix_(correlated_bits, correlated_bits)] = -0.8
    bit_partitions = hamming.group_bits(correlation, 3)
    assert sorted(sum(bit_partitions, [])) == list(range(64))
    assert set(correlated_bits) <= set(bit_partitions[0])
    assert [hamming.part_count(num_codes, 2) for num_codes in (10**6, 10**10)] == [3, 2]
