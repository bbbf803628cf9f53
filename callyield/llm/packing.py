"""Packing pieces of documents into training sequences by bounded-space best fit.

The algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than
First" (Algorithmica 2001).
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm.tokens import token_pieces

OPEN_BINS = 4_096
DOCS_PER_LANE = 16_384
MAX_TASKS = 100_000
LANE_BITS = 36


class BestFitPacker:
    """An online bin packer that keeps at most ``open_bins`` bins open.

    ``spaces`` is a bitmask in which bit f is set while an open bin has exactly f free slots. The
    best fit for a piece is the lowest set bit at or above its length, and the fullest bin is the
    lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        if capacity < 1 or open_bins < 1:
            raise ValueError("capacity and open_bins must be positive")
        self.capacity = capacity
        self.open_bins = open_bins
        self.spaces = 0
        self.bins_with: dict[int, list[int]] = {}
        self.open = 0
        self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its bin and offset.

        If a new bin would exceed ``open_bins``, the fullest bin is closed first.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} does not fit a sequence of {self.capacity}"
            )
        if fit_mask := self.spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.open == self.open_bins and length < self.capacity:
                self._take(_lowest_bit(self.spaces))
            bin_id, free_space = self.started, self.capacity
            self.started += 1
        if remaining := free_space - length:
            self.bins_with.setdefault(remaining, []).append(bin_id)
            self.spaces |= 1 << remaining
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self.bins_with[free_space]
        if len(bins) == 1:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame, capacity: int, eos_token_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign a sequence and offset to each piece from :func:`callyield.llm.tokens.token_pieces`.

    No token is dropped, however long the text. A null or empty text occupies one token position.
    Duplicate rows and rows with a null id are packed like any other, and empty input gives empty
    output. Other columns are ignored.
    """
    pieces = token_pieces(docs, capacity, eos_token_id, tokenizer_path)
    return pack_pieces(pieces, capacity, docs.count())


def pack_pieces(
    pieces: DataFrame, capacity: int, num_docs: int, open_bins: int = OPEN_BINS
) -> DataFrame:
    """Set ``sequence_id`` and ``offset`` for rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into independent shards (``lane``), whose count scales with
    ``num_docs``. Each shard is packed in batches (``wave``) of about ``open_bins`` documents,
    sorted by descending length so that short pieces arrive while partly filled bins are still
    open. Ties are broken by id. The result does not depend on the input partitioning.
    """
    num_lanes = max(1, ceil(num_docs / DOCS_PER_LANE))
    num_waves = max(1, ceil(num_docs / num_lanes / open_bins))

    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_lane = packer = None
        for lanes, lengths in batches:
            placements = []
            for lane, length in zip(lanes.to_pylist(), lengths.to_pylist()):
                if lane != current_lane:
                    current_lane = lane
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                placements.append(((lane << LANE_BITS) + bin_id, offset))
            yield pa.array(
                placements, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )

    piece_hash = F.xxhash64("doc_id", "piece")
    bucketed = pieces.drop("sequence_id", "offset").select(
        F.pmod(piece_hash, F.lit(num_lanes)).alias("lane"),
        F.pmod(F.xxhash64(piece_hash), F.lit(num_waves)).alias("wave"),
        F.struct("*").alias("row"),
    )
    partitioned = bucketed.repartitionById(
        min(num_lanes, MAX_TASKS), F.col("lane").cast("int")
    )
    partitioned = partitioned.sortWithinPartitions(
        "lane", "wave", F.desc("row.length"), "row.doc_id", "row.piece"
    )
    # Only lanes and lengths are sent to Python. Each placement depends on the preceding rows, so
    # the UDF is marked nondeterministic to stop the optimiser from dropping the sort or pushing a
    # filter below it.
    pack_udf = F.arrow_udf(
        pack, "sequence_id bigint, offset bigint"
    ).asNondeterministic()
    return partitioned.withColumn("place", pack_udf("lane", "row.length")).select(
        "row.*", "place.*"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
