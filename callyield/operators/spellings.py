"""Cluster spelling variants of free-text values without pairwise comparison.

Two distinct strings have edit distance 1 exactly when they share a single-wildcard pattern:
``cl?rk`` matches ``clerk``, ``clark`` and ``clrk``. Each string is expanded into its patterns and
linked to the first string matching each one, so the edge count is linear in the total string
length rather than quadratic in the number of strings.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.hashing import digest
from callyield.operators.components import connected_components
from callyield.operators.lookup import Lookup
from callyield.operators.metrics import Outcome, outcome_counts
from callyield.storage.scratch import materialize

MIN_TYPO_LENGTH = 5
CHARS_PER_TASK = 2_000_000

# Patterns are hashed in blocks to avoid rereading a long string at every position.
# The block size grows with the square root of the pattern length.
_MIN_BLOCK = 32


def normalise_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters; nothing else is normalised."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def group_spelling_variants(
    df: DataFrame, field: str, outcome: Outcome, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return each non-null value's ``total`` and its cluster's ``main`` spelling and ``group_yes``.

    Values share a cluster if their normalised forms are equal or, for forms of at least
    ``min_length`` characters, connected by a chain of single edits. ``main`` is the most
    frequent spelling in the cluster.
    """
    counts_df = outcome_counts(df.filter(F.isnotnull(field)), [field], outcome)
    normalised_df = materialize(counts_df.withColumn("form", normalise_text(field)))
    nodes_df = materialize(
        normalised_df.select("form")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    components_df = connected_components(
        find_one_edit_edges(nodes_df.filter(F.length("form") >= min_length))
    )

    clusters_df = nodes_df.join(components_df, "node", "left").selectExpr(
        "form", "coalesce(component, node) AS component"
    )
    variants_df = materialize(normalised_df.join(clusters_df, "form").drop("form"))
    most_frequent = F.min(F.struct(-F.col("total"), field))[field]
    canonical_df = variants_df.groupBy("component").agg(
        most_frequent.alias("main"),
        F.sum("yes_count").alias("group_yes"),
        F.count("*").alias("size"),
    )
    labelled_df = Lookup(canonical_df, ["component"], "size").join(variants_df)
    return labelled_df.select(field, "total", "main", "group_yes")


def find_one_edit_edges(nodes_df: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that put any two forms at edit distance 1 in the same component."""
    total_chars = nodes_df.agg(F.sum(F.length("form"))).first()[0] or 0
    num_partitions = max(
        nodes_df.sparkSession.sparkContext.defaultParallelism,
        total_chars // CHARS_PER_TASK,
    )
    # The wildcard either replaces a character (skip 1) or is inserted between two (skip 0).
    blocks_df = (
        nodes_df.repartition(num_partitions, "node")
        .selectExpr("*", "explode(array(0, 1)) AS skip")
        .selectExpr(
            "*", f"greatest({_MIN_BLOCK}, int(sqrt(length(form) - skip))) AS width"
        )
        .selectExpr("*", "explode(sequence(0, length(form) - skip, width)) AS start")
    )
    context_sql = (
        "concat(start, ':', left(form, start), substr(form, start + width + skip))"
    )
    block_contexts_df = blocks_df.select(
        "node",
        "skip",
        F.expr("substr(form, start + 1, width - 1 + skip) AS block"),
        digest(F.expr(context_sql)).alias("context"),
    )
    pattern_sql = "context, at, left(block, at), substr(block, at + skip + 1)"
    patterns_df = block_contexts_df.selectExpr(
        "*", "explode(sequence(0, length(block) - skip)) AS at"
    ).selectExpr(
        "node AS a",
        f"xxhash64(1, {pattern_sql}) AS high",
        f"xxhash64(2, {pattern_sql}) AS low",
    )
    # The 128-bit hash identifies a pattern, which matches at most one string per wildcard value.
    min_node = F.min("a").over(Window.partitionBy("high", "low"))
    return patterns_df.select("a", min_node.alias("b")).filter("a != b")
