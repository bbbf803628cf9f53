"""Frequent pattern mining and segment selection for customer targeting."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.functions.literals import literal_dataframe
from callyield.models.traits import (
    ONE_PERCENT,
    Vocabulary,
    count_frequent_values,
    min_support_count,
    pair_counts,
)
from callyield.operators.metrics import Outcome, merge_counts, outcome_counts, with_rate

_FIELDS_PER_PASS = 3


def mine_frequent_patterns(
    df: DataFrame,
    fields: Sequence[str],
    outcome: Outcome,
    min_support: Fraction = Fraction(1, 50),
) -> DataFrame:
    """Return each value combination that meets ``min_support`` among positives, with rate and lift.

    A null in the result is a wildcard. Wildcards are expanded a few fields at a time, and
    infrequent prefixes are pruned before the next expansion to limit the fan-out.
    """
    total, positives = outcome_counts(df, [], outcome).collect()[0]
    min_count = min_support_count(positives, min_support)
    [frequent_values] = count_frequent_values(
        df, fields, [(outcome.is_positive, min_count)]
    )
    vocabulary = Vocabulary.of(fields, frequent_values)
    patterns_df = counts_df = vocabulary.patterns(df, outcome)

    for start in range(0, len(fields), _FIELDS_PER_PASS):
        prefix_fields = list(fields[: start + _FIELDS_PER_PASS])
        counts_df = _expand_wildcards(counts_df, prefix_fields[start:])
        if len(prefix_fields) < len(fields):
            # Each subset of the prefix fields has at most 1 / min_support frequent prefixes.
            expanded_df = _expand_wildcards(
                merge_counts(patterns_df, prefix_fields), prefix_fields
            )
            prefix_counts_df = merge_counts(expanded_df, prefix_fields)
            frequent_df = prefix_counts_df.filter(f"yes_count >= {min_count}").select(
                prefix_fields
            )
            counts_df = counts_df.join(
                F.broadcast(frequent_df), prefix_fields, "left_semi"
            )
        counts_df = merge_counts(counts_df, fields)

    frequent_patterns_df = counts_df.filter(
        f"yes_count >= {min_count} AND {' + '.join(fields)} > 0"
    )
    labels = [vocabulary.label_of(name).alias(name) for name in fields]
    rates_df = with_rate(frequent_patterns_df.select(*labels, "total", "yes_count"))
    return rates_df.withColumn(
        "lift", F.try_divide(F.col("yes_rate") * total, F.lit(positives))
    )


def _expand_wildcards(counts_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each row into all variants with a subset of ``fields`` set to the wildcard code 0."""
    for name in fields:
        variants = F.expr(f"IF({name} = 0, array(0), array(0, {name}))")
        counts_df = counts_df.withColumn(name, F.explode(variants))
    return counts_df


def select_target_segments(
    df: DataFrame,
    fields: Sequence[str],
    outcome: Outcome,
    max_segments: int = 10,
    min_support: Fraction = ONE_PERCENT,
) -> DataFrame:
    """Greedily select up to ``max_segments`` feature value pairs by rate among uncovered records.

    A segment must cover ``min_support`` of all records, so each field pair yields at most
    ``1 / min_support`` candidates. Candidates are counted once; each step then counts only the
    newly covered records and subtracts them.
    """
    min_count = min_support_count(df.count(), min_support)
    vocabulary = Vocabulary.of(
        fields, count_frequent_values(df, fields, [(F.lit(True), min_count)])[0]
    )
    features = vocabulary.traits
    uncovered_df = vocabulary.patterns(df, outcome)
    candidate_filter = f"total >= {min_count} AND yes_count > 0"
    candidates = _collect_pair_counts(
        pair_counts(uncovered_df, fields).filter(candidate_filter)
    )

    def sort_key(pair: tuple[int, int]) -> tuple:
        (total, positives), first, second = (
            candidates[pair],
            features[pair[0]],
            features[pair[1]],
        )
        return (
            -Fraction(positives, total),
            -total,
            first.field,
            second.field,
            first.label,
            second.label,
        )

    segments = []
    while candidates and len(segments) < max_segments:
        best_pair = min(candidates, key=sort_key)
        segments.append(
            (
                len(segments) + 1,
                *features[best_pair[0]],
                *features[best_pair[1]],
                *candidates[best_pair],
            )
        )
        if len(segments) == max_segments:
            break
        segment_filter = " AND ".join(
            f"{features[code].field} = {code}" for code in best_pair
        )
        covered_counts = _collect_pair_counts(
            pair_counts(uncovered_df.filter(segment_filter), fields)
        )
        uncovered_df = uncovered_df.filter(f"NOT ({segment_filter})")
        for pair in covered_counts.keys() & candidates.keys():
            total, positives = (
                a - b
                for a, b in zip(candidates.pop(pair), covered_counts[pair], strict=True)
            )
            if total >= min_count and positives > 0:
                candidates[pair] = total, positives

    schema = (
        "step int, field_1 string, label_1 string, field_2 string, label_2 string,"
        " total bigint, yes_count bigint"
    )
    return with_rate(literal_dataframe(df.sparkSession, segments, schema))


def _collect_pair_counts(
    counts_df: DataFrame,
) -> dict[tuple[int, int], tuple[int, int]]:
    return {
        (first, second): (total, positives)
        for first, second, total, positives in counts_df.collect()
    }
