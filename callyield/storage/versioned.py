"""A versioned Parquet table that is replaced atomically, so readers never see partial writes."""

import re
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.functions.literals import literal_dataframe
from callyield.storage.folders import Folder, OwnedFolder

RETENTION_CONF = "spark.callyield.versionsKept"
DEFAULT_RETAINED_VERSIONS = 5

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_VERSION_NAME = re.compile(r"v(\d+)")
_ANY_VERSION_NAME = re.compile(r"(v|batch=)(\d+)")


class VersionedTable:
    """A table stored as ``v0``, ``v1``, ...; the highest version with ``_SUCCESS`` is current.

    A streaming job numbers versions by micro-batch and derives each from the previous one,
    so a retried batch is never double-counted. An instance retains only its most recent
    versions; increase ``spark.callyield.versionsKept`` for slow readers. Versions from
    earlier runs are not deleted; :func:`superseded_versions` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._written: deque[OwnedFolder] = deque()

    def path_of(self, version: int) -> str:
        return f"{self._folder.path}/v{version}"

    def is_complete(self, version: int) -> bool:
        return (self._folder / f"v{version}/_SUCCESS").exists()

    def latest(self, before: int | None = None) -> int | None:
        """Return the highest committed version, optionally limited to those below ``before``."""
        matches = filter(None, map(_VERSION_NAME.fullmatch, self._folder.names()))
        for version in sorted((int(match[1]) for match in matches), reverse=True):
            if (before is None or version < before) and self.is_complete(version):
                return version
        return None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the :meth:`latest` version, or return an empty DataFrame if there is none."""
        version = self.latest(before)
        if version is None:
            return literal_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(self.path_of(version))

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` as ``version`` (the next by default). Committed versions are immutable."""
        if version is not None and self.is_complete(version):
            # Stateful streaming operators commit their state only when their output is consumed.
            df.write.format("noop").mode("append").save()
            return

        with self._new_version(version) as path:
            writer = df.write.mode("overwrite").partitionBy(*partition_by)
            writer.option(_SUCCESS_MARKER_CONF, True).parquet(path)

    def write_partitions(
        self, column: str, partitions: Mapping[str, DataFrame]
    ) -> None:
        """Write the next version, with each entry of ``partitions`` under ``<column>=<key>``.

        Writing partitions separately avoids the sort that a single partitioned write requires.
        """
        options = {_SUCCESS_MARKER_CONF: False, "partitionOverwriteMode": "static"}
        with self._new_version() as path:
            for i, (value, df) in enumerate(partitions.items()):
                writer = df.withColumn(column, F.lit(value)).write.options(**options)
                writer.parquet(path, "append" if i else "overwrite", partitionBy=column)
            Folder(self.spark, path).mark("_SUCCESS")

    @contextmanager
    def _new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield the output path, then prune this instance's versions to the retention limit."""
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        path = self.path_of(version)
        if not Folder(self.spark, path).exists():
            self._written.append(OwnedFolder(self.spark, path))
        yield path
        max_versions = max(
            2, int(self.spark.conf.get(RETENTION_CONF, str(DEFAULT_RETAINED_VERSIONS)))
        )
        while len(self._written) > max_versions:
            self._written.popleft().remove()


def superseded_versions(folder: Folder) -> Iterator[str]:
    """Yield the paths of obsolete versions of all tables under ``folder``.

    The last two committed versions are retained because a retried batch reads the previous one.
    """
    names = folder.names()
    matches = filter(None, map(_ANY_VERSION_NAME.fullmatch, names))
    versions = sorted(matches, key=lambda version: int(version[2]))
    if not versions:
        for name in names:
            if name != "checkpoint" and (folder / name).is_folder():
                yield from superseded_versions(folder / name)
        return
    committed = [
        v for v in versions if v[1] != "v" or (folder / f"{v[0]}/_SUCCESS").exists()
    ]
    cutoff_index = versions.index(committed[-2]) if len(committed) > 1 else 0
    yield from (f"{folder.path}/{version[0]}" for version in versions[:cutoff_index])
