"""Bucketed storage for unbounded streaming state, where each micro-batch needs a small subset."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.concurrency import run_concurrently
from callyield.functions.literals import literal_dataframe
from callyield.storage.folders import Folder, OwnedFolder


class BucketedState:
    """Versioned state stored under ``bucket=<name>/batch=<id>/``, with one bucket per key range.

    A micro-batch reads the latest prior version of each bucket it touches and writes a new
    version under its batch ID. A retry overwrites only that version, and other buckets are never
    listed or read. Versions written by this instance are deleted once no retry can need them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, bucket: Column
    ):
        self.spark = spark
        self.schema = schema
        self.bucket = F.concat(F.lit("b"), F.coalesce(bucket.cast("string"), F.lit("")))
        self._folder = Folder(spark, path)
        self._written: dict[str, list[OwnedFolder]] = defaultdict(list)

    def touched_by(self, df: DataFrame) -> list[str]:
        """Collect a micro-batch's distinct buckets: one per key range, regardless of row count."""
        return [row[0] for row in df.select(self.bucket).distinct().collect()]

    def read(self, buckets: Sequence[str], before: int) -> DataFrame:
        """Read the latest version of each given bucket with a batch ID less than ``before``."""
        if before and not self._folder.exists():
            raise FileNotFoundError(
                f"earlier batches left no state in {self._folder.path}"
            )

        def find_latest_path(bucket: str) -> str | None:
            bucket_dir = self._folder / f"bucket={bucket}"
            versions = (int(name.removeprefix("batch=")) for name in bucket_dir.names())
            version = max(
                (version for version in versions if version < before), default=None
            )
            return None if version is None else f"{bucket_dir.path}/batch={version}"

        latest_paths = run_concurrently(
            self.spark, [partial(find_latest_path, bucket) for bucket in buckets]
        )
        if paths := list(filter(None, latest_paths)):
            return self.spark.read.schema(self.schema).parquet(*paths)
        return literal_dataframe(self.spark, [], self.schema)

    def write(self, df: DataFrame, buckets: Sequence[str], batch_id: int) -> None:
        """Write ``df`` as the full snapshot of ``buckets`` after batch ``batch_id``."""
        for bucket in buckets:
            version_dir = self._folder / f"bucket={bucket}/batch={batch_id}"
            if not version_dir.exists():
                self._written[bucket].append(OwnedFolder(self.spark, version_dir.path))
        bucketed = df.withColumns({"bucket": self.bucket, "batch": F.lit(batch_id)})
        writer = bucketed.hint("rebalance", "bucket").write.partitionBy(
            "bucket", "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, "overwrite"
        )
        for bucket in buckets:
            while len(self._written[bucket]) > 2:
                self._written[bucket].pop(0).remove()
