"""A shallow decision tree with equality splits, for analysing which customers subscribe."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.literals import collection_literal, literal_dataframe
from callyield.operators.metrics import Outcome, merge_counts, outcome_counts, with_rate
from callyield.storage.scratch import materialize


class Counts(NamedTuple):
    total: int
    yes_count: int

    def without(self, other: "Counts") -> "Counts":
        return Counts(self.total - other.total, self.yes_count - other.yes_count)


class Split(NamedTuple):
    """A split on ``fields[position] == label``, with the counts of matching records."""

    position: int
    label: str
    matching: Counts


def fit_decision_tree(
    df: DataFrame,
    fields: Sequence[str],
    outcome: Outcome,
    max_depth: int = 4,
    min_side: int = 50,
) -> DataFrame:
    """Fit a decision tree and return one row per node.

    Node k routes records whose ``field`` equals ``label`` to node 2k and the rest to 2k+1. Every
    value is evaluated, and the split that reduces Gini impurity most is chosen. Ties are broken by
    field order, then by lowest label. Each level takes one pass over the distinct records.
    """
    patterns_df = materialize(outcome_counts(df, fields, outcome))
    level_counts = {1: Counts(*merge_counts(patterns_df).fillna(0).collect()[0])}
    node_counts = dict(level_counts)
    split_rules: dict[int, tuple[str, str]] = {}

    for _ in range(max_depth):
        routed_df = patterns_df.withColumn(
            "node", _route_to_node(1, split_rules)
        ).filter(F.col("node").isin(*level_counts))
        splits = _find_best_splits(routed_df, fields, level_counts, min_side)
        if not splits:
            break
        level_counts = {}
        for node, (position, label, left_counts) in splits.items():
            split_rules[node] = fields[position], label
            level_counts[2 * node] = left_counts
            level_counts[2 * node + 1] = node_counts[node].without(left_counts)
        node_counts |= level_counts

    rows = [
        (node, *split_rules.get(node, (None, None)), *node_counts[node])
        for node in sorted(node_counts)
    ]
    schema = "node_id int, field string, label string, total bigint, yes_count bigint"
    return with_rate(literal_dataframe(df.sparkSession, rows, schema))


def _route_to_node(node: int, split_rules: Mapping[int, tuple[str, str]]) -> Column:
    if node not in split_rules:
        return F.lit(node)
    field, label = split_rules[node]
    matches = F.col(field) == label
    return F.when(matches, _route_to_node(2 * node, split_rules)).otherwise(
        _route_to_node(2 * node + 1, split_rules)
    )


def _find_best_splits(
    routed_df: DataFrame,
    fields: Sequence[str],
    level_counts: Mapping[int, Counts],
    min_side: int,
) -> dict[int, Split]:
    """Shortlist each node's splits by approximate gain in Spark, then pick by exact gain."""
    unpivoted_df = routed_df.select(
        "node",
        F.posexplode(F.array(*fields)).alias("position", "label"),
        "total",
        "yes_count",
    )
    parent_counts = collection_literal(dict(level_counts), "map<string,array<bigint>>")
    valid_splits_df = (
        merge_counts(
            unpivoted_df.filter("label IS NOT NULL"), ["node", "position", "label"]
        )
        .withColumn("whole", F.element_at(parent_counts, F.col("node").cast("string")))
        .filter(f"least(total, whole[0] - total) >= {max(min_side, 1)}")
    )
    imbalance = "CAST(yes_count AS decimal(19)) * whole[0] - CAST(total AS decimal(19)) * whole[1]"
    approx_gain = F.expr(
        f"float(pow({imbalance}, 2) / total / (whole[0] - total)) AS gain"
    )
    # Keep the top two ranks: rounding error can demote the best split by at most one rank.
    gain_rank = F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("gain")))
    top_splits_df = (
        valid_splits_df.select("*", approx_gain)
        .filter("gain > 0")
        .withColumn("place", gain_rank)
        .filter("place <= 2")
        .groupBy("node", "total", "yes_count")
        .agg(F.min(F.struct("position", "label")))
    )

    splits_by_node: dict[int, list[Split]] = defaultdict(list)
    for node, total, yes_count, rule in top_splits_df.collect():
        splits_by_node[node].append(Split(*rule, Counts(total, yes_count)))
    return {
        node: min(
            (-_gini_gain(split.matching, level_counts[node]), split) for split in splits
        )[1]
        for node, splits in splits_by_node.items()
    }


def _gini_gain(child: Counts, parent: Counts) -> Fraction:
    """Return the impurity decrease from splitting ``parent`` into ``child`` and the remainder."""
    imbalance = child.yes_count * parent.total - child.total * parent.yes_count
    return Fraction(
        imbalance**2, child.total * (parent.total - child.total) * parent.total
    )
