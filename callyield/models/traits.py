"""Encode frequent feature values as integers and aggregate records into pattern counts.

A field has at most ``1 / min_support`` values that each occur in ``min_support`` of the records,
so the vocabulary fits in a query plan regardless of table size. Models iterate over the counts
of distinct code combinations (patterns) instead of over individual records.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.literals import collection_literal
from callyield.functions.names import quoted
from callyield.operators.metrics import Outcome, merge_counts, outcome_counts
from callyield.operators.shapes import unpivot_fields
from callyield.storage.scratch import materialize

ONE_PERCENT = Fraction(1, 100)

# Maps each numeric field to the lower edges of its bands (bins).
Bands = Mapping[str, Sequence[int]]


class FeatureValue(NamedTuple):
    """A categorical value of a field, such as ``clerk`` for ``job``."""

    field: str
    label: str


def band_label(name: str, bands: Bands) -> Column:
    """Return a field's band label, such as ``25 to 34``, or its raw value if it has no bands."""
    if name not in bands:
        return F.col(name)
    edges, quoted_name = bands[name], quoted(name)
    when_clauses = " ".join(
        f"WHEN {quoted_name} < {high} THEN '{low if high == low + 1 else f'{low} to {high - 1}'}'"
        for low, high in pairwise(edges)
    )
    return F.expr(
        f"CASE WHEN {quoted_name} < {edges[0]} THEN 'below {edges[0]}' {when_clauses}"
        f" WHEN {quoted_name} IS NOT NULL THEN 'from {edges[-1]}' END"
    )


def with_bands(df: DataFrame, bands: Bands) -> DataFrame:
    """Replace each numeric column in ``bands`` with its band label."""
    return df.withColumns({name: band_label(name, bands) for name in bands})


def min_support_count(total: int, min_support: Fraction) -> int:
    """Return the number of records out of ``total`` needed to meet ``min_support`` (at least 1)."""
    return max(1, ceil(total * min_support))


def count_frequent_values(
    df: DataFrame, fields: Sequence[str], subsets: Sequence[tuple[Column, int]]
) -> list[dict[FeatureValue, int]]:
    """Count the frequent feature values in each ``(condition, min_count)`` subset.

    A value is frequent if it occurs in at least ``min_count`` records matching ``condition``.
    All subsets are counted in a single scan.
    """
    flags = {f"in_{i}": condition for i, (condition, _) in enumerate(subsets)}
    min_counts = dict(zip(flags, (min_count for _, min_count in subsets), strict=True))
    counts = (
        unpivot_fields(df.withColumns(flags), fields, keep=flags)
        .groupBy("field", "label")
        .agg(*(F.expr(f"count_if({flag}) AS {flag}") for flag in flags))
        .filter("label IS NOT NULL")
        .filter(
            " OR ".join(
                f"{flag} >= {min_count}" for flag, min_count in min_counts.items()
            )
        )
        .collect()
    )
    return [
        {
            FeatureValue(row.field, row.label): row[flag]
            for row in sorted(counts)
            if row[flag] >= min_count
        }
        for flag, min_count in min_counts.items()
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Integer codes for feature values, starting at 1. Nulls and unknown values map to 0."""

    fields: Sequence[str]
    codes: Mapping[FeatureValue, int]

    @classmethod
    def of(
        cls, fields: Sequence[str], features: Iterable[FeatureValue]
    ) -> "Vocabulary":
        return cls(
            fields,
            {
                feature: code
                for code, feature in enumerate(sorted(set(features)), start=1)
            },
        )

    @property
    def traits(self) -> dict[int, FeatureValue]:
        return {code: feature for feature, code in self.codes.items()}

    def encoded(self, field: str) -> Column:
        codes = {
            feature.label: code
            for feature, code in self.codes.items()
            if feature.field == field
        }
        code = F.try_element_at(
            collection_literal(codes, "map<string,int>"), F.col(field)
        )
        return F.coalesce(code, F.lit(0)).alias(field)

    def label_of(self, code: Column | str) -> Column:
        labels = [None, *(feature.label for feature in self.codes)]
        return F.get(collection_literal(labels, "array<string>"), code)

    def patterns(
        self, df: DataFrame, outcome: Outcome, also_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return materialized outcome counts for each distinct combination of codes."""
        encoded_cols = map(self.encoded, self.fields)
        return materialize(outcome_counts(df, [*encoded_cols, *also_by], outcome))


def pair_counts(patterns_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return outcome counts per co-occurring code pair; ``first`` comes from the earlier field.

    Each pattern explodes to at most one row per field pair, regardless of data size.
    """
    codes_df = patterns_df.withColumn("codes", F.array_remove(F.array(*fields), 0))
    pairs_df = codes_df.selectExpr("*", "posexplode(codes) AS (at, first)").selectExpr(
        "*", "explode(slice(codes, at + 2, size(codes))) AS second"
    )
    return merge_counts(pairs_df, ["first", "second"])
