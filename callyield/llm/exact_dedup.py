"""Incremental exact deduplication of a corpus.

Each batch is written as an immutable snapshot with three tables: ``texts`` holds the texts not
found in any earlier snapshot, bucketed by digest; ``filters`` holds binary fuse filters of their
digests; and ``members`` maps each document to its stored text. Digests are only used to find
candidates: duplicates are confirmed by comparing bytes.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callyield.concurrency import run_concurrently
from callyield.llm import corpus
from callyield.llm.batches import SLICE_BYTES, slice_batches
from callyield.llm.buckets import read_buckets, write_buckets
from callyield.llm.fuse_filter import FuseFilter
from callyield.storage.folders import Folder
from callyield.storage.scratch import scratch_path, short_lived_scratch

BUCKET_BYTES = 32 * 1024 * 1024
MAX_BUCKETS = 65_536
ROW_BYTES = 128

_SEAL = "sealed-"
_TEXT_ID = "struct<snapshot: int, run: bigint>"
_TEXTS = f"digest binary, run bigint, text_id {_TEXT_ID}, stored boolean, text string"
_MEMBERS = f"doc_id bigint, digest binary, text_id {_TEXT_ID}"
_FILTERS = "shard bigint, filter binary"


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


@dataclass(frozen=True)
class Snapshot:
    """The tables for one batch. ``buckets`` is a power of two and also the filter shard count."""

    folder: Folder
    buckets: int

    def path(self, table: str) -> str:
        return (self.folder / table).qualified

    def texts(self) -> DataFrame:
        return read_buckets(
            self.folder.spark, self.path("texts"), _TEXTS, "digest", self.buckets
        )

    def write_filters(self) -> None:
        def build_filter(keys: pa.Table) -> pa.Table:
            filter_bytes = FuseFilter.build(keys["key"].to_numpy()).to_bytes()
            return pa.table({"shard": keys["shard"][:1], "filter": [filter_bytes]})

        keys = _assign_shards(self.texts().filter("stored"), self.buckets)
        keys.groupBy("shard").applyInArrow(build_filter, _FILTERS).write.parquet(
            self.path("filters")
        )

    def screen(self, digests: DataFrame, num_shards: int) -> DataFrame:
        """Return the ``digests`` that may be in this snapshot, using at least ``num_shards``."""

        def probe_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
            if not keys.num_rows or not filters.num_rows:
                return keys.select(["digest"]).slice(0, 0)
            fuse_filter = FuseFilter.from_bytes(filters["filter"][0].as_py())
            return keys.select(["digest"]).filter(
                fuse_filter.may_contain(keys["key"].to_numpy())
            )

        num_shards = max(num_shards, self.buckets)
        stored_filters = self.folder.spark.read.schema(_FILTERS).parquet(
            self.path("filters")
        )
        subshard = F.explode(
            F.sequence("shard", F.lit(num_shards - 1), F.lit(self.buckets))
        )
        filters = stored_filters.select(subshard.alias("shard"), "filter").groupBy(
            "shard"
        )
        keys = _assign_shards(digests, num_shards).groupBy("shard")
        return keys.cogroup(filters).applyInArrow(probe_filter, "digest binary")

    def candidates(self, digests: DataFrame, num_shards: int) -> DataFrame:
        """Return stored texts matching ``digests``. Only filter hits are shuffled for the join."""
        filter_hits = self.screen(digests, num_shards).hint("shuffle_hash")
        return self.texts().filter("stored").join(filter_hits, "digest", "left_semi")


class SnapshotIndex:
    """A single-writer directory of snapshots. Text comparison is ASCII case-insensitive."""

    def __init__(
        self, spark: SparkSession, path: str, digest: Callable[[bytes], bytes] = sha256
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.digest = digest

    def snapshots(self) -> list[Snapshot]:
        """List committed snapshots, skipping partial output from an interrupted :meth:`add`."""
        return [
            Snapshot(self.folder / name, int(marker.removeprefix(_SEAL)))
            for name in self.folder.names()
            for marker in (self.folder / name).names()
            if marker.startswith(_SEAL)
        ]

    def add(self, docs: DataFrame) -> Snapshot:
        """Commit a batch as the next snapshot, reading it once and shuffling its texts once."""
        snapshot_id = max(map(int, self.folder.names()), default=-1) + 1
        with short_lived_scratch(self.spark):
            runs = self._stage(docs)
            total_bytes = runs.agg(F.sum(F.col("bytes") + ROW_BYTES)).first()[0] or 0
            num_buckets = min(
                1 << (total_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS
            )
            snapshot = Snapshot(self.folder / f"{snapshot_id:06d}", num_buckets)
            texts = self._identified(runs, snapshot_id, num_buckets)
            write_buckets(texts, snapshot.path("texts"), "digest", num_buckets)

            text_ids = snapshot.texts().select("run", "digest", "text_id")
            members = runs.select("run", "doc_ids").join(text_ids, "run")
            members = members.select(
                F.explode("doc_ids").alias("doc_id"), "digest", "text_id"
            )
            write_members = lambda: members.write.parquet(snapshot.path("members"))
            run_concurrently(self.spark, [write_members, snapshot.write_filters])
        snapshot.folder.mark(f"{_SEAL}{num_buckets}")
        return snapshot

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per added row.

        Each duplicate group keeps its largest ``doc_id``, regardless of text length. Null text is
        treated as empty. Repeated input rows each produce an output row and count toward
        ``group_size``; all rows tied for the largest ID are ``kept``. A null ID is kept only if its
        group has no non-null ID. Empty batches add no rows, and other columns are ignored.
        """
        paths = [snapshot.path("members") for snapshot in self.snapshots()]
        members = self.spark.read.schema(_MEMBERS).parquet(*paths)
        members = members.select("doc_id", "digest", "text_id.*")
        stats = members.groupBy("snapshot", "run").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        duplicates = corpus.build_lookup(
            stats.filter("group_size > 1"), ["snapshot", "run"], "group_size"
        )
        return duplicates.join(members, "left").selectExpr(
            "doc_id",
            "nvl(keep_id, doc_id) AS keep_id",
            "nvl(group_size, 1L) AS group_size",
            "doc_id <=> nvl(keep_id, doc_id) AS kept",
            "digest",
        )

    def _stage(self, docs: DataFrame) -> DataFrame:
        """Stage one row with a unique ID per run (a group of equal texts in one Arrow batch).

        This map-side aggregation prevents frequent texts from becoming hot keys.
        """
        digest = self.digest

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, limit=4 * SLICE_BYTES):
                dict_encoded = pc.ascii_lower(batch["text"]).dictionary_encode()
                ids = pa.table({"code": dict_encoded.indices, "id": batch["doc_id"]})
                runs = ids.group_by("code", use_threads=False).aggregate(
                    [("id", "list")]
                )
                texts = dict_encoded.dictionary
                digests = pa.array(
                    [digest(text.as_py()) for text in texts.cast(pa.binary())]
                )
                doc_ids = runs.sort_by("code")["id_list"].combine_chunks()
                yield pa.record_batch(
                    {"digest": digests, "text": texts, "doc_ids": doc_ids}
                )

        texts = docs.select(corpus.long_id(), corpus.sanitize_text())
        runs = texts.mapInArrow(
            deduplicate_batches, "digest binary, text string, doc_ids array<bigint>"
        )
        runs = runs.withColumns(
            {
                "run": F.monotonically_increasing_id(),
                "bytes": F.octet_length("text").cast("bigint"),
            }
        )
        path = scratch_path(self.spark, "runs")
        runs.write.parquet(path, compression="zstd")
        return self.spark.read.schema(runs.schema).parquet(path)

    def _identified(
        self, runs: DataFrame, snapshot_id: int, num_buckets: int
    ) -> DataFrame:
        """Assign a ``text_id`` to each run, retaining the text only for its first occurrence."""
        texts = runs.select("digest", "run", "text").repartition(num_buckets, "digest")
        known_id = F.lit(None).cast(_TEXT_ID)
        if snapshots := self.snapshots():
            digests = runs.select("digest").distinct()
            matches = reduce(
                DataFrame.union, (s.candidates(digests, num_buckets) for s in snapshots)
            )
            candidates = F.collect_list(F.struct("text", "text_id")).alias("rivals")
            by_digest = (
                matches.repartition(num_buckets, "digest")
                .groupBy("digest")
                .agg(candidates)
            )
            texts = texts.join(by_digest, "digest", "left")
            known_id = F.get(
                F.filter("rivals", lambda x: x.text == F.col("text")), 0
            ).text_id

        first_run = F.min("run").over(Window.partitionBy("digest", "text"))
        texts = (
            texts.withColumn("known", known_id)
            .drop("rivals")
            .withColumn("first", first_run)
        )
        return texts.selectExpr(
            "digest",
            "run",
            f"nvl(known, named_struct('snapshot', {snapshot_id}, 'run', first)) AS text_id",
            "known IS NULL AND run = first AS stored",
            "if(known IS NULL AND run = first, text, NULL) AS text",
        )


def exact_groups(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Compute :meth:`SnapshotIndex.groups` for a table, ingested in ``num_batches`` ID ranges.

    Using more batches reduces peak scratch and shuffle space without changing the result.
    """
    spark = docs.sparkSession
    docs = docs.select(corpus.long_id(), "text")
    quantiles = [i / num_batches for i in range(num_batches)]
    bounds = (docs.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or [])[
        1:
    ]
    at_or_above = [
        F.isnotnull("doc_id") & (F.col("doc_id") >= bound) for bound in bounds
    ]
    index = SnapshotIndex(spark, scratch_path(spark, "snapshots"))
    for lower_cond, upper_cond in zip(
        [F.lit(True), *at_or_above], [*at_or_above, F.lit(False)]
    ):
        index.add(docs.filter(lower_cond & ~upper_cond))
    return index.groups()


def _assign_shards(digests: DataFrame, num_shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.select(
        "digest", key.alias("key"), F.pmod(key, F.lit(num_shards)).alias("shard")
    )
