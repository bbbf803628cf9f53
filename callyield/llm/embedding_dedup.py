"""Find near-duplicate vectors with sorted projection passes (Charikar, STOC 2002, section 5).

Each pass sorts the vectors by a random-hyperplane LSH signature and compares them within a sliding
window. Verified pairs from all passes are merged into connected components. A window cannot hold
all neighbours of a vector in a large component, so the edges within each component are then
counted exactly, tile by tile and without materializing them.

Vectors skewed in one direction can share a signature prefix without being similar, which can push
a similar pair out of each other's window. These oversized buckets are detected and compared
exactly, also in tiles. Two vectors are therefore always compared if they share a prefix in any
pass, regardless of the rest of the data.

The passes use int8-quantized vectors. Each stores a bound on its angular quantization error, so
the triangle inequality resolves most pairs and only the rest need the full-precision vectors.
"""

from collections.abc import Iterator
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from callyield.functions.hashing import digest
from callyield.llm import corpus
from callyield.llm.union_find import find_roots
from callyield.operators.ordered import with_row_number
from callyield.storage.scratch import materialize

WINDOW = 32
MISS_RATE = 1e-5
MAX_PASSES = 256
BLOCK_ROWS = 2_048
TILE_ROWS = 512
# Tolerance, in radians, for floating-point error when computing an angle.
ANGLE_MARGIN = 1e-6


def embedding_groups(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    window: int = WINDOW,
    miss_rate: float = MISS_RATE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster rows with equal ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of other rows matched directly), ``component_id`` (the
    smallest reachable id) and ``kept``. There are no false positives. Enough passes are run that a
    pair exactly at the threshold is missed with probability at most ``miss_rate``, however dense
    the label.

    Each input row yields one output row, so empty input gives empty output. A row matches nothing
    if its label is null, or if its vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different dimensions never match. Identical vectors, including duplicate
    rows, match each other and are deduplicated before the search. A row with a null id never
    supplies a component's id. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < window < BLOCK_ROWS:
        raise ValueError(
            f"threshold must be between 0 and 1, and window below {BLOCK_ROWS}"
        )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    row_hash = F.when(is_valid, digest(F.to_json(F.struct("label", "embedding"))))
    scope = F.concat_ws(":", F.size("embedding"), "label")
    hashed_df = materialize(
        vectors_df.select(
            corpus.long_id("vec_id"),
            row_hash.alias("content"),
            scope.alias("scope"),
            "embedding",
        )
    )
    nodes_df = materialize(
        hashed_df.filter(F.isnotnull("content"))
        .groupBy("content", "scope", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    max_scope_size = (
        nodes_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    n_passes = pass_count(max_scope_size, threshold, window, miss_rate)
    keys_df = materialize(_sort_keys(nodes_df, n_passes))
    edges_df = _window_links(nodes_df, keys_df, threshold, window)
    members_df = materialize(corpus.assign_components(nodes_df, edges_df))
    oversized_df = materialize(
        _oversized_bucket_nodes(
            keys_df, members_df, prefix_bits(max_scope_size, window), window
        )
    )
    if not oversized_df.isEmpty():
        new_edges_df = materialize(
            _oversized_bucket_links(nodes_df, oversized_df, threshold)
        )
        if not new_edges_df.isEmpty():
            edges_df = (
                members_df.selectExpr("component AS a", "node AS b")
                .filter("a != b")
                .union(new_edges_df)
            )
            members_df = materialize(corpus.assign_components(nodes_df, edges_df))
    linked_df = members_df.select("node", "component_id").join(
        _count_neighbours(members_df, threshold, tile_rows), "node"
    )
    dupes_df = nodes_df.join(linked_df, "node", "left").filter(
        "copies > 1 OR partners IS NOT NULL"
    )
    dupes_df = dupes_df.select(
        "content", "first_id", "copies", "component_id", "partners"
    )
    return (
        corpus.build_lookup(dupes_df, ["content"], "copies")
        .join(hashed_df.select("vec_id", "content"), "left")
        .selectExpr(
            "vec_id",
            "nvl(copies - 1, 0) + nvl(partners, 0) AS n_links",
            "coalesce(component_id, first_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.equal_null("vec_id", "component_id"))
    )


def prefix_bits(n_vectors: int, window: int) -> int:
    """Return the prefix length giving buckets of at most half a window for uniform vectors."""
    return ceil(log2(max(n_vectors / window, 1))) + 1


def pass_count(n_vectors: int, threshold: float, window: int, miss_rate: float) -> int:
    """Return the number of passes needed to meet ``miss_rate`` for pairs at ``threshold``.

    Two vectors are compared, in a window or an oversized bucket, if they share a signature prefix.
    """
    collision_prob = (1 - acos(threshold) / pi) ** prefix_bits(n_vectors, window)
    n_passes = ceil(log(miss_rate) / log(1 - collision_prob))
    if n_passes > MAX_PASSES:
        raise ValueError(
            f"this would take {n_passes} passes: raise threshold, window or miss_rate"
        )
    return n_passes


def _window_links(
    nodes_df: DataFrame, keys_df: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as the similar pairs in all windows."""
    max_angle = acos(threshold)

    def compare_block(block: pa.Table) -> pa.Table:
        groups = _group_by_dimension(block.sort_by("place"))
        return pa.concat_tables(
            _window_pairs(*group, max_angle, window) for group in groups
        )

    # Overlap consecutive blocks so that no window is truncated at a block boundary.
    block_expr = f"explode(sequence(place div {BLOCK_ROWS}, (place + {window}) div {BLOCK_ROWS}))"
    numbered_df = with_row_number(keys_df, ["pass", "shelf", "bits", "node"], "place")
    blocks_df = numbered_df.selectExpr("node", "place", f"{block_expr} AS block")
    by_block = blocks_df.join(_quantize_embeddings(nodes_df), "node").groupBy("block")
    pairs_df = by_block.applyInArrow(compare_block, "a bigint, b bigint, sure boolean")
    pairs_df = materialize(pairs_df.groupBy("a", "b").agg(F.max("sure").alias("sure")))

    # A node is in at most 2 * window candidate pairs per pass, so the join keys are not skewed.
    candidates_df = (
        pairs_df.filter("NOT sure")
        .join(nodes_df.selectExpr("node AS a", "embedding"), "a")
        .join(nodes_df.selectExpr("node AS b", "embedding AS other"), "b")
    )
    verified_df = _with_cosine(candidates_df).filter(F.col("cosine") >= threshold)
    return pairs_df.filter("sure").select("a", "b").union(verified_df.select("a", "b"))


def _sort_keys(nodes_df: DataFrame, n_passes: int) -> DataFrame:
    """Return each node's sort key per ``pass``: scope hash (``shelf``) and signature (``bits``)."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _group_by_dimension(pa.table(batch)):
                for pass_id in range(n_passes):
                    planes = np.random.default_rng(pass_id).standard_normal(
                        (vectors.shape[1], 64)
                    )
                    bits = (
                        np.packbits(vectors @ planes > 0).view(">i8").astype(np.int64)
                    )
                    keys = rows.select(["node", "shelf"]).append_column("bits", [bits])
                    yield from keys.append_column(
                        "pass", [np.full(len(bits), pass_id)]
                    ).to_batches()

    scoped_df = nodes_df.select("node", F.xxhash64("scope").alias("shelf"), "embedding")
    return scoped_df.mapInArrow(
        compute_signatures, "node bigint, shelf bigint, bits bigint, pass bigint"
    )


def _quantize_embeddings(nodes_df: DataFrame) -> DataFrame:
    """Quantize each ``embedding`` to int8 and add ``slack``, a bound on the angular error."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _group_by_dimension(pa.table(batch)):
                levels = np.rint(
                    127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
                )
                offsets = np.arange(
                    0, vectors.size + 1, vectors.shape[1], dtype=np.int32
                )
                quantized = pa.ListArray.from_arrays(
                    offsets, levels.astype(np.int8).ravel()
                )
                chord_lengths = np.linalg.norm(
                    vectors - _l2_normalize(quantized), axis=1
                )
                error_bounds = (2 * np.arcsin(chord_lengths / 2) + ANGLE_MARGIN).astype(
                    np.float32
                )
                result = rows.select(["node", "scope"]).append_column(
                    "embedding", quantized
                )
                yield from result.append_column("slack", [error_bounds]).to_batches()

    schema = "node bigint, scope string, embedding array<tinyint>, slack float"
    return nodes_df.select("node", "scope", "embedding").mapInArrow(quantize, schema)


def _window_pairs(
    rows: pa.Table, vectors: np.ndarray, limit: float, window: int
) -> pa.Table:
    """Find pairs in a sorted run of quantized vectors that are, or may be, within angle ``limit``.

    Confirmed (``sure``) pairs are reduced to a star graph per component, and candidate pairs within
    a component are dropped. A cluster of near-duplicates therefore yields about one pair per row
    instead of one per window position.
    """
    nodes = rows["node"].to_numpy()
    error_bounds = rows["slack"].to_numpy()
    scopes = rows["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
    confirmed, candidates = [], []
    for lag in range(1, window + 1):
        angles = np.arccos(
            np.einsum("ij,ij->i", vectors[:-lag], vectors[lag:]).clip(-1, 1)
        )
        angles[scopes[:-lag] != scopes[lag:]] = np.inf
        max_error = error_bounds[:-lag] + error_bounds[lag:]
        confirmed.append(np.flatnonzero(angles + max_error <= limit) + [[0], [lag]])
        candidates.append(np.flatnonzero(angles - max_error <= limit) + [[0], [lag]])

    roots = find_roots(len(nodes), *np.hstack(confirmed))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    unresolved = np.hstack(candidates)
    unresolved = unresolved[:, roots[unresolved[0]] != roots[unresolved[1]]]
    a, b = np.sort(
        nodes[np.hstack([[roots[non_roots], non_roots], unresolved])], axis=0
    )
    return pa.table({"a": a, "b": b, "sure": np.arange(len(a)) < len(non_roots)})


def _oversized_bucket_nodes(
    keys_df: DataFrame, members_df: DataFrame, n_bits: int, window: int
) -> DataFrame:
    """Return the nodes of each signature-prefix bucket (``crowd``) too large for one window.

    Each row includes the node's current ``component``, which is the node itself if it has no edges.
    """
    bucket_id = F.xxhash64("pass", "shelf", F.shiftrightunsigned("bits", 64 - n_bits))
    bucketed_df = keys_df.select("node", "shelf", bucket_id.alias("crowd"))
    sizes_df = (
        bucketed_df.groupBy("crowd")
        .agg(F.count("*").alias("size"))
        .filter(f"size > {window + 1}")
    )
    return (
        corpus.build_lookup(sizes_df, ["crowd"], "size")
        .join(bucketed_df)
        .join(members_df.select("node", "component"), "node", "left")
        .selectExpr("node", "shelf", "nvl(component, node) AS component", "crowd")
    )


def _oversized_bucket_links(
    nodes_df: DataFrame, oversized_df: DataFrame, threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` connecting components with a similar pair in an oversized bucket.

    A bucket's core is its largest component, which need not be compared with itself. When the same
    nodes share a bucket in many passes, it is cheaper to pool them and compare them once.
    """

    def link_components(tile: pa.Table) -> pa.Table:
        vectors, (low, high) = _l2_normalize(tile["embedding"]), _tile_side_masks(tile)
        components, codes = np.unique(tile["component"].to_numpy(), return_inverse=True)
        left, right = np.nonzero(vectors[low] @ vectors[high].T >= threshold)
        roots = components[
            find_roots(len(components), codes[low][left], codes[high][right])
        ]
        return pa.table({"a": roots, "b": components}).filter(roots != components)

    pooled_df = oversized_df.withColumn("crowd", F.col("shelf")).distinct()
    buckets_df = oversized_df.withColumn("pooled", F.lit(False)).union(
        pooled_df.select("*", F.lit(True))
    )
    layouts_df = materialize(
        buckets_df.groupBy("shelf", "pooled", "crowd", "component")
        .agg(F.count("*").alias("nodes"))
        .groupBy("shelf", "pooled", "crowd")
        .agg(
            F.max(F.struct("nodes", "component")).alias("largest"),
            F.sum("nodes").alias("size"),
        )
        .withColumn("core_slots", F.expr(f"ceil(largest.nodes / {BLOCK_ROWS})"))
        .withColumn("rim_slots", F.expr(f"ceil((size - largest.nodes) / {BLOCK_ROWS})"))
        .filter("rim_slots > 0")
    )
    cost_expr = "size * rim_slots + (size - largest.nodes) * core_slots"
    strategy_df = layouts_df.groupBy("shelf").agg(
        F.expr(f"sum(if(pooled, 1, -1) * ({cost_expr})) < 0 AS pooled"),
        F.count("*").alias("runs"),
    )
    best_layouts_df = corpus.build_lookup(
        strategy_df, ["shelf", "pooled"], "runs"
    ).join(layouts_df)
    bucket_nodes_df = (
        corpus.build_lookup(best_layouts_df, ["shelf", "pooled", "crowd"], "size")
        .join(buckets_df)
        .withColumn("core", F.expr("component = largest.component"))
        .join(nodes_df.select("node", "scope", "embedding"), "node")
    )
    tiles = _group_into_tiles(
        bucket_nodes_df, ["scope", "crowd"], ["component", "embedding"]
    )
    return tiles.applyInArrow(link_components, "a bigint, b bigint").distinct()


def _group_into_tiles(
    rows: DataFrame, group: list[str], value_cols: list[str]
) -> GroupedData:
    """Split each group into tiles that cover all row pairs, except pairs within its ``core``."""
    # Hash rows into slots, numbering the non-core (rim) slots first. A tile is a pair of slots.
    slot = "if(core, rim_slots + pmod(xxhash64(node), core_slots), pmod(xxhash64(node), rim_slots))"
    n_paired_slots = "rim_slots + if(core, 0, core_slots)"
    return (
        rows.filter("rim_slots > 0")
        .withColumn("slot", F.expr(slot))
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.expr(f"{n_paired_slots} - 1")))
        )
        .withColumns(
            {"low": F.least("slot", "other"), "high": F.greatest("slot", "other")}
        )
        .select(*group, "low", "high", "slot", *value_cols)
        .groupBy(*group, "low", "high")
    )


def _tile_side_masks(tile: pa.Table) -> list[np.ndarray]:
    return [pc.equal(tile["slot"], tile[side]).to_numpy() for side in ("low", "high")]


def _count_neighbours(
    members_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return ``(node, partners)``: the number of rows each node matches, excluding its own copies.

    A component's core lies within half the threshold angle of an anchor member, so all core pairs
    match. Only pairs with a member outside the core need to be compared.
    """

    def count_matches(tile: pa.Table) -> pa.Table:
        vectors = _l2_normalize(tile["embedding"])
        copies = tile["copies"].to_numpy()
        low, high = _tile_side_masks(tile)
        is_match = vectors[low] @ vectors[high].T >= threshold
        match_counts = np.zeros(len(copies), np.int64)
        if (low & high).any():
            np.fill_diagonal(is_match, False)
        match_counts[low], match_counts[high] = (
            is_match @ copies[high],
            copies[low] @ is_match,
        )
        return pa.table({"node": tile["node"], "partners": match_counts})

    members_df = members_df.select("component", "node", "copies", "embedding")
    anchors_df = members_df.groupBy("component").agg(
        F.min_by("embedding", "node").alias("other"), F.count("*").alias("size")
    )
    pairs_df = (
        corpus.build_lookup(anchors_df, ["component"], "size")
        .join(members_df)
        .drop("size")
    )
    is_core = F.col("cosine") > cos(acos(threshold) / 2) + 1e-12
    members_df = materialize(
        _with_cosine(pairs_df).withColumn("core", is_core).drop("cosine")
    )
    layouts_df = members_df.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if("core") / tile_rows).alias("core_slots"),
        F.ceil(F.count_if(~F.col("core")) / tile_rows).alias("rim_slots"),
        F.count("*").alias("size"),
    )
    members_df = corpus.build_lookup(layouts_df, ["component"], "size").join(members_df)
    tiles = _group_into_tiles(
        members_df, ["component"], ["node", "copies", "embedding"]
    )
    tile_counts_df = tiles.applyInArrow(count_matches, "node bigint, partners bigint")
    core_counts_df = members_df.filter("core").selectExpr(
        "node", "core_copies - copies AS partners"
    )
    return (
        tile_counts_df.union(core_counts_df)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def _with_cosine(df: DataFrame) -> DataFrame:
    """Replace ``other`` with ``cosine``, its double-precision similarity to ``embedding``."""

    def compute_cosine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _group_by_dimension(pa.table(batch)):
                cosines = np.einsum("ij,ij->i", vectors, _l2_normalize(rows["other"]))
                scored_rows = rows.drop_columns("other").append_column(
                    "cosine", [cosines]
                )
                yield from scored_rows.to_batches()

    return df.mapInArrow(
        compute_cosine, df.drop("other").withColumn("cosine", F.lit(0.0)).schema
    )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows of each embedding dimension, in order, with a matrix of their unit vectors."""
    dimensions = pc.list_value_length(table["embedding"])
    for dimension in pc.unique(dimensions):
        rows = table.filter(pc.equal(dimensions, dimension))
        yield rows, _l2_normalize(rows["embedding"])


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scale first to avoid overflow when squaring extreme values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
