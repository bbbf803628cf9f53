"""Campaign metric definitions shared by full tables, micro-batches and their logs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from callyield.functions.names import quoted


@dataclass(frozen=True)
class Outcome:
    """The outcome column and its labels. Matching is case- and whitespace-sensitive."""

    column: str
    positive: str
    negative: str | None = None

    @property
    def is_positive(self) -> Column:
        """True for ``positive`` and false for everything else, including null."""
        return self._text.eqNullSafe(self.positive)

    @property
    def is_negative(self) -> Column:
        """True for ``negative`` or, if it is unset, any non-null value other than ``positive``."""
        if self.negative is None:
            return self._text.isNotNull() & ~self.is_positive
        return self._text.eqNullSafe(self.negative)

    @property
    def is_known(self) -> Column:
        return self.is_positive | self.is_negative

    @property
    def is_open(self) -> Column:
        return self._text.isNull()

    @property
    def is_invalid(self) -> Column:
        return ~(self.is_known | self.is_open)

    @property
    def _text(self) -> Column:
        return F.expr(f"CAST({quoted(self.column)} AS string)")


def filter_positives(records: DataFrame, outcome: Outcome) -> DataFrame:
    """Return records with a positive outcome. The filter is pushed down to the scan."""
    return records.filter(outcome.is_positive)


def volume(records: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and ``total_label``, which adds thousands separators."""
    return records.selectExpr(
        "count(*) AS total_rows", "format_number(count(*), 0) AS total_label"
    )


def outcome_counts(
    records: DataFrame, group_by: Sequence[Column | str], outcome: Outcome
) -> DataFrame:
    """Count records (``total``) and positives (``yes_count``) per group, including null keys."""
    return records.groupBy(*group_by).agg(
        F.expr("count(*) AS total"), F.count_if(outcome.is_positive).alias("yes_count")
    )


def merge_counts(counts: DataFrame, group_by: Sequence[Column | str] = ()) -> DataFrame:
    """Roll up the output of :func:`outcome_counts` into coarser groups."""
    return counts.groupBy(*group_by).agg(*sum_measures("total", "yes_count"))


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in map(quoted, measures)]


def with_rate(counts: DataFrame) -> DataFrame:
    """Add ``yes_rate``, unrounded; null where ``total`` is 0."""
    return counts.withColumn("yes_rate", F.try_divide("yes_count", "total"))


def overall_stats(records: DataFrame, outcome: Outcome) -> Column:
    """Return the table-wide ``(total, yes_count, yes_rate)`` struct as a scalar subquery."""
    return (
        with_rate(outcome_counts(records, [], outcome)).select(F.struct("*")).scalar()
    )


@dataclass(frozen=True)
class Count:
    """A per-group record count named ``measure``, limited to positives if ``only`` is set."""

    name: str
    keys: tuple[str, ...]
    measure: str
    only: Outcome | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.keys if self.only is None else (*self.keys, self.only.column)

    @property
    def counts(self) -> tuple[str, ...]:
        return (self.measure,)

    @property
    def value_fields(self) -> list[StructField]:
        return [StructField(self.measure, LongType())]

    def of(self, records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Count records per group. Groups with no matching records are omitted."""
        filtered = (
            records if self.only is None else filter_positives(records, self.only)
        )
        grouped = filtered.groupBy(*per, *map(quoted, self.keys))
        return grouped.agg(F.expr(f"count(*) AS {quoted(self.measure)}"))

    def merge(self, log: DataFrame, per: Sequence[Column | str] = ()) -> DataFrame:
        """Sum the partial counts produced by :meth:`of`."""
        return log.groupBy(*per, *map(quoted, self.keys)).agg(
            *sum_measures(self.measure)
        )


@dataclass(frozen=True)
class Rate:
    """A per-group record count, positive count and positive rate."""

    name: str
    keys: tuple[str, ...]
    outcome: Outcome

    measure = "total"
    counts = ("total", "yes_count")
    value_fields = (
        StructField("total", LongType()),
        StructField("yes_count", LongType()),
        StructField("yes_rate", DoubleType()),
    )

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.keys, self.outcome.column)

    def of(self, records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Compute the counts and rate per group. A group without positives has rate 0."""
        return with_rate(
            outcome_counts(records, [*per, *map(quoted, self.keys)], self.outcome)
        )

    def merge(self, log: DataFrame, per: Sequence[Column | str] = ()) -> DataFrame:
        """Sum partial counts and recompute the rate, since rates cannot be summed or averaged."""
        return with_rate(merge_counts(log, [*per, *map(quoted, self.keys)]))


Metric = Count | Rate
