"""Hamming distance self-join over 64-bit codes, using the generalised pigeonhole principle.

Split the bits into m parts and give part i a threshold t(i) >= -1. If the thresholds sum to
d - m + 1, two codes within distance d differ in at most t(i) bits of some part (Qin et al.,
"GPH: Similarity Search in Hamming Space", ICDE 2018). Thresholds are allocated per code, so a code
can skip a part that would produce many candidates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm import corpus
from callyield.storage.scratch import materialize

MAX_DISTANCE = 3
HOT_BUCKET_SIZE = 4_096
HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16
PROBE_BATCH_SIZE = 1_000_000


def find_close_pairs(
    codes: DataFrame, max_distance: int, max_bucket_size: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Return all ``code`` pairs ``(a, b)``, a < b, that differ in at most ``max_distance`` bits.

    ``codes`` must be materialized and distinct. A pair appears once for each part that finds it.
    A code that probes a bucket larger than ``max_bucket_size`` looks up each of its possible
    neighbours instead. This bounds the work per code and per join key without missing any pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    num_codes = codes.count()
    parts = group_bits(
        _bit_correlation(codes, num_codes), part_count(num_codes, max_distance)
    )
    estimator = CandidateEstimator.fit(codes, num_codes, parts, max_distance)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_codes = batch["code"].to_numpy()
            thresholds = allocate_thresholds(estimator.costs(batch_codes))
            for part, bits in enumerate(parts):
                for threshold in range(max_distance + 1):
                    yield from _generate_probes(
                        batch_codes[thresholds[part] == threshold],
                        part,
                        bits,
                        threshold,
                    )

    probes = codes.mapInArrow(emit_probes, "a bigint, part int, signature bigint")
    signatures = F.array(
        *(F.col("code").bitwiseAND(F.lit(_mask(bits))) for bits in parts)
    )
    index = codes.select(F.col("code").alias("b"), F.posexplode(signatures))
    index = index.toDF("b", "part", "signature")
    join_keys = ["part", "signature"]
    hot_buckets = (
        index.groupBy(join_keys).count().filter(F.col("count") > max_bucket_size)
    )
    hot_bucket_lookup = corpus.build_lookup(hot_buckets, join_keys, "count")
    if hot_bucket_lookup.table.isEmpty():
        return _verify_candidates(probes.join(index, join_keys), max_distance)

    hot_codes = materialize(hot_bucket_lookup.join(probes).select("a").distinct())
    index = hot_bucket_lookup.join(index, "left").filter(F.isnull("count"))
    candidates = (
        probes.join(hot_codes, "a", "left_anti").join(index, join_keys).select("a", "b")
    )
    neighbours = _neighbour_pairs(hot_codes, max_distance).join(
        codes.toDF("b"), "b", "left_semi"
    )
    return _verify_candidates(candidates.unionByName(neighbours), max_distance)


def part_count(num_codes: int, max_distance: int) -> int:
    """Return the lowest-cost number of parts, assuming uniformly distributed codes.

    Larger inputs get fewer, wider parts.
    """

    def estimate_cost(num_parts: int) -> float:
        width = 64 // num_parts
        allocations = np.array_split(range(max_distance + 1), num_parts)
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1) for units in allocations
        )
        return num_probes * (PROBE_COST + num_codes / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlation: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the 64 bits into ``num_parts`` evenly sized parts, keeping correlated bits together.

    This confines skew to one part, which threshold allocation can then avoid.
    """
    affinity = np.abs(correlation) * (1 - np.eye(64))
    unassigned, parts = list(range(64)), []
    for width in map(len, np.array_split(range(64), num_parts)):
        part = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(affinity[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return lowest-cost thresholds ``[part, code]``, given ``costs[part, threshold + 1, code]``.

    Dynamic programming allocates d + 1 units among the parts; a part's threshold is its units - 1.
    """
    num_parts, num_options, num_codes = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        total_costs = np.full((num_options, num_options, num_codes), np.inf)
        for k in range(num_options):
            total_costs[k:, k] = min_costs[: num_options - k] + part_costs[k]
        min_costs = total_costs.min(axis=1)
        choices.append(total_costs.argmin(axis=1))

    units = np.empty((num_parts, num_codes), np.int64)
    units[0] = num_options - 1
    for part in range(num_parts - 1, 0, -1):
        units[part] = choices[part - 1][units[0], np.arange(num_codes)]
        units[0] -= units[part]
    return units - 1


@dataclass(frozen=True)
class Histogram:
    """``shares[d, v]`` is the fraction of codes whose ``bits`` are at Hamming distance d from v."""

    bits: Sequence[int]
    shares: np.ndarray


@dataclass(frozen=True)
class CandidateEstimator:
    """Estimates candidate counts from each part's histograms, assuming they are independent."""

    total: int
    max_distance: int
    parts: Sequence[Sequence[Histogram]]

    @classmethod
    def fit(
        cls,
        codes: DataFrame,
        num_codes: int,
        parts: Sequence[Sequence[int]],
        max_distance: int,
    ):
        num_bins = 1 << HISTOGRAM_BITS
        subparts = [
            (part, bits.tolist())
            for part, part_bits in enumerate(parts)
            for bits in np.array_split(part_bits, ceil(len(part_bits) / HISTOGRAM_BITS))
        ]

        def count_values(batch_codes: np.ndarray) -> np.ndarray:
            subpart_values = (_gather_bits(batch_codes, bits) for _, bits in subparts)
            return np.array(
                [np.bincount(values, minlength=num_bins) for values in subpart_values]
            )

        histograms = [[] for _ in parts]
        for (part, bits), counts in zip(
            subparts, _aggregate_counts(codes, count_values, (len(subparts), num_bins))
        ):
            values = np.arange(1 << len(bits))[:, None]
            masks_by_distance = [
                _flip_masks(range(len(bits)), d) for d in range(max_distance + 1)
            ]
            distance_counts = np.array(
                [counts[values ^ masks].sum(axis=1) for masks in masks_by_distance]
            )
            histograms[part].append(
                Histogram(bits, distance_counts / max(num_codes, 1))
            )
        return cls(num_codes, max_distance, histograms)

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Return expected candidates plus probe cost, indexed ``[part, threshold + 1, code]``."""
        num_distances = self.max_distance + 1
        costs = np.zeros((len(self.parts), num_distances + 1, len(codes)))
        for part, histograms in enumerate(self.parts):
            pmf, *other_pmfs = (
                hist.shares[:, _gather_bits(codes, hist.bits)] for hist in histograms
            )
            for other in other_pmfs:
                pmf = [
                    sum(pmf[d - e] * other[e] for e in range(d + 1))
                    for d in range(num_distances)
                ]
            width = sum(len(hist.bits) for hist in histograms)
            num_probes = np.array(
                [[_hamming_ball_size(width, d)] for d in range(num_distances)]
            )
            costs[part, 1:] = (
                self.total * np.cumsum(pmf, axis=0) + PROBE_COST * num_probes
            )
        return costs


def unpack_bits(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of 64 bits, least significant bit first."""
    return np.unpackbits(codes.view(np.uint8), bitorder="little").reshape(-1, 64)


def _bit_correlation(codes: DataFrame, num_codes: int) -> np.ndarray:
    def count_cooccurrences(batch_codes: np.ndarray) -> np.ndarray:
        bits = unpack_bits(batch_codes).astype(np.float64)
        return bits.T @ bits

    joint_probs = _aggregate_counts(codes, count_cooccurrences, (64, 64)) / max(
        num_codes, 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _aggregate_counts(
    codes: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum fixed-size count arrays over all codes, aggregating per partition before the shuffle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(batch["code"].to_numpy()) for batch in batches), np.zeros(shape)
        ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums != 0]})

    totals = (
        codes.mapInArrow(aggregate_partition, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return result


def _neighbour_pairs(codes: DataFrame, max_distance: int) -> DataFrame:
    def emit_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_probes(
                batch["a"].to_numpy(), 0, range(64), max_distance
            )

    probes = corpus.ensure_min_partitions(codes).mapInArrow(
        emit_neighbours, "a bigint, part int, signature bigint"
    )
    return probes.selectExpr("a", "signature AS b")


def _generate_probes(
    codes: np.ndarray, part: int, bits: Sequence[int], threshold: int
) -> Iterator[pa.RecordBatch]:
    if not len(codes):
        return
    masks = np.concatenate(
        [_flip_masks(bits, distance) for distance in range(threshold + 1)]
    )
    for chunk in np.array_split(
        codes, ceil(len(codes) * len(masks) / PROBE_BATCH_SIZE)
    ):
        signatures = ((chunk & _mask(bits))[:, None] ^ masks).ravel()
        parts = np.full(len(signatures), part, np.int32)
        yield pa.record_batch(
            {"a": chunk.repeat(len(masks)), "part": parts, "signature": signatures}
        )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def _mask(bits: Sequence[int]) -> int:
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def _flip_masks(bits: Sequence[int], distance: int) -> np.ndarray:
    return np.array(
        [_mask(subset) for subset in combinations(bits, distance)], np.int64
    )


def _gather_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(((codes >> bit) & 1) << position for position, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))
