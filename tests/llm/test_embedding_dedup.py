from collections import Counter
from math import acos, cos, inf, nan, sin

import numpy as np
import pytest

from callyield.llm import embedding_dedup, queries
from callyield.llm.embedding_dedup import embedding_groups, pass_count
from tests.llm.corpora import (
    collect_row_counts,
    find_connected_components,
    min_non_null,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows) -> Counter:
    def normalize(vector, label):
        if (
            label is None
            or not vector
            or None in vector
            or not np.isfinite(vector).all()
        ):
            return None
        scaled = np.array(vector) / (np.abs(vector).max() or 1)
        return scaled / np.linalg.norm(scaled) if scaled.any() else None

    unit_vectors = [normalize(vector, label) for _, vector, label in rows]

    def are_similar(a: int, b: int) -> bool:
        if (
            a == b
            or unit_vectors[a] is None
            or unit_vectors[b] is None
            or rows[a][2] != rows[b][2]
        ):
            return False
        return (
            len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= 0.98
        )

    expected = Counter()
    for i, component in enumerate(find_connected_components(len(rows), are_similar)):
        min_id = min_non_null(rows[member][0] for member in component)
        degree = sum(are_similar(i, j) for j in component)
        expected[rows[i][0], degree, min_id, rows[i][0] == min_id] += 1
    return expected


def test_finds_all_edges_in_clusters_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(0)
    cluster_specs = [
        (250, 0.13),
        (120, 0.01),
        (60, 0.07),
        *[(2, 0.13)] * 80,
        *[(1, 0)] * 200,
    ]
    clusters = [
        rng.normal(rng.normal(size=32), noise, (size, 32))
        for size, noise in cluster_specs
    ]
    vectors = np.vstack(clusters)
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 10 == 0))
        for vec_id, vector in zip(ids, vectors.tolist())
    ]
    rows += [(1_000 + i, *rows[i % 2 * 300][1:]) for i in range(200)]
    result_df = embedding_groups(
        spark.createDataFrame(rows, SCHEMA), window=8, tile_rows=64
    )
    assert collect_row_counts(result_df) == brute_force(rows)


def test_pairs_near_threshold_use_exact_cosine_similarity(spark):
    rng = np.random.default_rng(1)
    rows = []
    for pair in range(100):
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        angle = acos(0.98) + (-1) ** pair * 10.0 ** -(2 + pair // 2 % 8)
        rotated = cos(angle) * base + sin(angle) * orthogonal
        rows += [(2 * pair, base.tolist(), 1), (2 * pair + 1, rotated.tolist(), 1)]
    actual = collect_row_counts(embedding_groups(spark.createDataFrame(rows, SCHEMA)))
    assert actual == brute_force(rows)
    assert all(degree == vec_id // 2 % 2 for vec_id, degree, _, _ in actual)


def test_finds_all_pairs_in_label_with_anisotropic_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(2)
    mean_vector, rows = rng.normal(size=128), []
    for pair in range(400):
        basis = np.column_stack([rng.normal(mean_vector, 0.2), rng.normal(size=128)])
        base, orthogonal = np.linalg.qr(basis)[0].T
        base *= np.sign(base @ mean_vector)
        rotated = 0.981 * base + sin(acos(0.981)) * orthogonal
        rows += [(2 * pair, base.tolist(), 1), (2 * pair + 1, rotated.tolist(), 1)]
    rows += [(1_000 + vec_id, vector, 2) for vec_id, vector, _ in rows[:50]]
    result_df = embedding_groups(spark.createDataFrame(rows, SCHEMA), window=2)
    assert collect_row_counts(result_df) == brute_force(rows)


def test_handles_edge_case_rows(spark):
    arc_rows = [(i, [cos(0.19 * i), sin(0.19 * i), 0.0], 1) for i in range(8)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, nan, 0.0],
        [inf, 0.0, 0.0],
    ]
    rows = [
        *arc_rows,
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)),
        *[
            (30, [1.0, 0.0, 0.0], None),
            (31, [1.0, 0.0, 0.0], None),
            (32, [1.0, 0.0, 0.0], 2),
        ],
        *[(33, [1.0, 0.0], 1), (34, [1e300, 0.0], 1), (35, [1e-300, -0.0], 1)],
        *[(36, [0.0, 0.0, 1.0], 1)] * 2,
        *[(None, [0.0, 0.0, 2.0], 1), (None, [0.0, 0.0, -1.0], 1), (None, None, None)],
        (37, [cos(0.21), -sin(0.21), 0.0], 1),
    ]
    result_df = embedding_groups(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert collect_row_counts(result_df) == brute_force(rows)


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = list(map(tuple, queries.table(spark, sample_dir, "embeddings").collect()))
    assert collect_row_counts(
        queries.embedding_near_duplicates(spark, sample_dir)
    ) == brute_force(rows)


def test_pass_count_grows_with_row_count_and_rejects_infeasible_search():
    assert pass_count(10**3, 0.98, 32, 1e-5) < pass_count(10**9, 0.98, 32, 1e-5) < 100
    with pytest.raises(ValueError, match="passes"):
        pass_count(10**9, 0.5, 32, 1e-5)
