"""Removing lines that several documents share, such as menus, licences and signatures.

Only the hashes of the lines feed the Bloom filters, in as many shards as their number calls for.
The text of a line is shuffled only if the twice-seen filter suspects it. Suspects are then
compared in full, so a filter's mistake costs time but never a line.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.functions.names import quoted
from callyield.llm import corpus
from callyield.llm.batches import slice_batches
from callyield.llm.bloom import BloomFilter, build_duplicate_filter
from callyield.storage.scratch import materialize

HASHES_PER_SHARD = 250_000
FILTER_BROADCAST_BYTES = 64 * 1024 * 1024

_SUSPECTS = "doc_id bigint, variant bigint, line int, key string"


def drop_shared_lines(
    docs: DataFrame, min_length: int = 10, broadcast_bytes: int = FILTER_BROADCAST_BYTES
) -> DataFrame:
    """Remove lines shared across documents from ``text``, and add ``n_lines`` and ``n_dropped``.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines
    whose key has at least ``min_length`` code points are kept only in the smallest ``doc_id``
    containing that key, which keeps all of its occurrences.

    Returns one row per input row, so empty input gives empty output. Texts are never truncated; a
    null or empty text counts as one empty line. Rows with the same id are one document, so
    duplicate rows do not remove lines from each other. Rows with a null id are one document that
    sorts last. Other columns pass through unless an output column replaces them.
    """
    texts = docs.select(corpus.long_id(), corpus.variant_hash(), corpus.sanitize_text())
    candidates = materialize(find_candidate_lines(texts, min_length, broadcast_bytes))
    key_stats = candidates.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = corpus.build_lookup(key_stats.where("n > 1"), ["key"], "n").join(
        candidates
    )
    lines_to_drop = _lines_by_row(duplicates.where("NOT doc_id <=> first"))

    join_key = F.struct(corpus.long_id(), corpus.variant_hash()).alias("row")
    other_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", "n_lines", "n_dropped")
    ]
    passthrough = F.struct(*map(quoted, other_cols)).alias("carried")
    joined = docs.select(join_key, passthrough, corpus.sanitize_text()).join(
        lines_to_drop, "row", "left"
    )
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(parts) - 1), lines), at -> parts[at])"
    )
    return joined.withColumn("parts", F.split("text", "\n")).selectExpr(
        "carried.*",
        f"if(lines IS NULL, text, array_join({kept_lines_sql}, '\\n')) AS text",
        "bigint(size(parts)) AS n_lines",
        "bigint(nvl(array_size(lines), 0)) AS n_dropped",
    )


def find_candidate_lines(
    texts: DataFrame, min_length: int, broadcast_bytes: int
) -> DataFrame:
    """Return the position and ``key`` of every duplicated line, plus a few false positives.

    The duplicate filters are broadcast if they fit in ``broadcast_bytes``. Otherwise the hashes
    are cogrouped with the filters by shard, and the candidate positions are joined to the texts.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                _extract_lines(part, min_length).drop_columns("key")
                for part in slice_batches([batch])
            ]
            lines = pa.concat_batches(parts).drop_columns("row")
            hashes = pd.Series(lines["hash"].to_numpy())
            yield lines.append_column(
                "surplus", pa.array(hashes.groupby(hashes).cumcount() > 1)
            )

    def build_shard_filter(shard: pa.Table) -> pa.Table:
        cells = build_duplicate_filter(shard["hash"].to_numpy()).cells
        return pa.table({"shard": shard["shard"][:1], "cells": [cells.tobytes()]})

    # Two occurrences per batch are enough to detect a duplicate. The rest skip the shuffle by
    # shard, so a frequent line cannot become a hot key.
    schema = "doc_id bigint, variant bigint, line int, hash bigint, surplus boolean"
    hashes = materialize(texts.mapInArrow(hash_lines, schema))
    num_shards = max(1, ceil(hashes.count() / HASHES_PER_SHARD))
    occurrences = hashes.where("NOT surplus").withColumn(
        "shard", F.pmod("hash", F.lit(num_shards))
    )
    by_shard = occurrences.select("shard", "hash").groupBy("shard")
    filters = materialize(
        by_shard.applyInArrow(build_shard_filter, "shard bigint, cells binary")
    )

    if (filters.agg(F.sum(F.length("cells"))).first()[0] or 0) <= broadcast_bytes:
        return _probe_broadcast_filters(texts, filters, num_shards, min_length)
    positions = _probe_sharded_filters(occurrences, filters).unionByName(
        hashes.where("surplus")
    )
    return _fetch_line_keys(texts, positions, min_length)


def _probe_broadcast_filters(
    texts: DataFrame, filters: DataFrame, num_shards: int, min_length: int
) -> DataFrame:
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(
        dict(filters.collect())
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = _extract_lines(batch, min_length)
            hashes = lines["hash"].to_numpy()
            is_candidate = np.zeros(len(hashes), bool)
            for shard, indices in (
                pd.Series(hashes).groupby(hashes % num_shards).indices.items()
            ):
                is_candidate[indices] = _deserialize_filter(
                    broadcast_filters.value[shard]
                ).may_contain(hashes[indices])
            yield lines.filter(is_candidate).drop_columns(["row", "hash"])

    return texts.mapInArrow(probe, _SUSPECTS)


def _probe_sharded_filters(occurrences: DataFrame, filters: DataFrame) -> DataFrame:
    def probe(lines: pa.Table, shard_filter: pa.Table) -> pa.Table:
        return lines.filter(
            _deserialize_filter(shard_filter["cells"][0].as_py()).may_contain(
                lines["hash"].to_numpy()
            )
        )

    cogrouped = occurrences.groupBy("shard").cogroup(filters.groupBy("shard"))
    return cogrouped.applyInArrow(probe, occurrences.schema).drop("shard")


def _fetch_line_keys(
    texts: DataFrame, positions: DataFrame, min_length: int
) -> DataFrame:
    def fetch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            candidates = pa.table(
                {
                    "row": _parent_indices(batch["lines"]),
                    "line": batch["lines"].flatten(),
                }
            )
            lines = pa.table(_extract_lines(batch, min_length))
            lines = lines.join(
                candidates, ["row", "line"], join_type="left semi", use_threads=False
            )
            yield from lines.drop_columns(["row", "hash"]).to_batches()

    keyed_texts = texts.withColumn("row", F.struct("doc_id", "variant"))
    return (
        keyed_texts.join(_lines_by_row(positions), "row")
        .drop("row")
        .mapInArrow(fetch_keys, _SUSPECTS)
    )


def _lines_by_row(positions: DataFrame) -> DataFrame:
    by_row = positions.groupBy(F.struct("doc_id", "variant").alias("row"))
    return by_row.agg(F.collect_set("line").alias("lines"))


def _extract_lines(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return the position, key and hash of each line that is long enough to deduplicate."""
    line_lists = pc.split_pattern(batch["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(line_lists.flatten()))
    row_indices = _parent_indices(line_lists)
    lines = pa.record_batch(
        {
            "row": row_indices,
            "doc_id": batch["doc_id"].take(row_indices),
            "variant": batch["variant"].take(row_indices),
            "line": (
                np.arange(len(row_indices)) - line_lists.offsets.to_numpy()[row_indices]
            ).astype(np.int32),
            "key": keys,
        }
    ).filter(pc.greater_equal(pc.utf8_length(keys), min_length))
    key_bytes = lines["key"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, key_bytes), np.uint64, len(key_bytes)
    )
    return lines.append_column("hash", pa.array(hashes.view(np.int64)))


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.arange(len(lists)).repeat(lists.value_lengths().to_numpy())


def _deserialize_filter(cells: bytes) -> BloomFilter:
    return BloomFilter(np.frombuffer(cells, np.uint8))
