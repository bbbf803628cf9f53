"""Named, typed output tables that are written one micro-batch at a time."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from callyield.concurrency import run_concurrently
from callyield.functions.literals import literal_dataframe
from callyield.functions.names import quoted
from callyield.storage.folders import Folder
from callyield.storage.versioned import VersionedTable

BATCH_ID = "batch_id"

_FOLDED = "folded"
_OWNER = "owner"


@dataclass(frozen=True)
class Table:
    """An output table definition. The stored schema is a batch ID followed by ``columns``.

    JDBC reads are range-partitioned on the integer column ``slice_by``.
    """

    name: str
    columns: StructType
    slice_by: str = BATCH_ID

    def __post_init__(self):
        if BATCH_ID in map(str.lower, self.columns.names):
            raise ValueError(f"{self.name}: the column name {BATCH_ID} is reserved")

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(BATCH_ID, LongType()), *self.columns.toNullable()]
        )

    def conform(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Select columns in schema order, using ``batch_id`` if given, else each row's batch ID."""
        batch_id_col = F.col(BATCH_ID) if batch_id is None else F.lit(batch_id)
        return df.select(
            batch_id_col.cast("bigint").alias(BATCH_ID),
            *map(quoted, self.columns.names),
        )


@dataclass(frozen=True)
class CompactionStats:
    """Data file counts before and after compaction."""

    files_before: int
    files_after: int


class Store(ABC):
    """A storage backend for output tables."""

    spark: SparkSession

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def stored_schema(self, table: Table) -> StructType:
        """Return the schema reported by the storage backend."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read all rows, including their batch IDs."""

    @abstractmethod
    def put_batch(self, table: Table, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to an existing table idempotently, replacing any previous attempt.

        Returns the materialized batch, which can be reused without recomputation.
        """

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must include the batch ID column."""

    @abstractmethod
    def owner(self, table: Table) -> str | None:
        """Return the ID of the only run that may add batches to the table and its logs, if set."""

    @abstractmethod
    def set_owner(self, table: Table, run_id: str) -> None:
        """Make ``run_id`` the table's owner, fencing off the previous owner."""

    def table(self, name: str) -> Table:
        """Return the definition of an existing table, based on its stored schema."""
        schema = self.stored_schema(Table(name, StructType()))
        return Table(
            name, StructType([field for field in schema if field.name != BATCH_ID])
        )

    def has_rows(self, table: Table) -> bool:
        return self.exists(table) and not self.read(table).isEmpty()

    def declare(self, *tables: Table) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        self.clear(*(table for table in tables if not self.exists(table)))

    def clear(self, *tables: Table) -> None:
        """Truncate each table, creating it if it does not exist."""
        writes = [
            partial(self.replace, table, self._no_rows(table)) for table in tables
        ]
        run_concurrently(self.spark, writes)

    def _no_rows(self, table: Table) -> DataFrame:
        return literal_dataframe(self.spark, [], table.schema)


class ParquetStore(Store):
    """Tables under ``root/<table>/v<n>/``, with one ``load=<batch id>`` partition per batch.

    Replacing a table writes a new version, so an interrupted write leaves the old one intact.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self, table: Table) -> bool:
        return self._versions(table).latest() is not None

    def stored_schema(self, table: Table) -> StructType:
        return self.spark.read.parquet(
            self._current(table), recursiveFileLookup=True
        ).schema

    def read(self, table: Table) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        return reader.parquet(self._current(table), recursiveFileLookup=True)

    def batches_before(self, table: Table, end: int) -> DataFrame:
        """Read batches with IDs in ``[0, end)``. Safe while later batches are being rewritten."""
        if not end:
            return self._no_rows(table)
        path_glob = f"{self._current(table)}/load={_glob_numbers_below(end)}"
        return self.spark.read.schema(table.schema).parquet(path_glob)

    def put_batch(self, table: Table, batch_id: int, df: DataFrame) -> DataFrame:
        path = f"{self._current(table)}/load={batch_id}"
        table.conform(df, batch_id).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def replace(
        self, table: Table, df: DataFrame, retryable: Sequence[int] = ()
    ) -> None:
        """Replace the table. Each ``retryable`` batch keeps a partition a retry can overwrite."""
        df = table.conform(df)
        if not retryable:
            self._versions(table).write(df)
            return
        batch_id = F.col(BATCH_ID)
        partition_col = F.when(
            batch_id.isin(*retryable), batch_id.cast("string")
        ).otherwise(_FOLDED)
        self._versions(table).write(
            df.withColumn("load", partition_col), partition_by=["load"]
        )

    def compact(self, table: Table, file_bytes: int) -> CompactionStats:
        """Compact all batches except the latest into files of about ``file_bytes``.

        Rows and batch IDs are unchanged, and the latest batch can still be retried. This is
        a no-op if no batch has been added since the last compaction.
        """
        if file_bytes < 1:
            raise ValueError("a file holds at least one byte")
        folder = Folder(self.spark, self._current(table))
        df = self.read(table)
        files_before = self._file_count(table)
        latest_id = df.agg(F.max(BATCH_ID)).first()[0]
        is_uncompacted = ~F.col("_metadata.file_path").contains(f"/load={_FOLDED}/")
        older_df = df.filter(F.col(BATCH_ID) < latest_id)
        if older_df.filter(is_uncompacted).isEmpty():
            return CompactionStats(files_before, files_before)
        num_files = (
            folder.size() - (folder / f"load={latest_id}").size()
        ) // file_bytes + 1
        repartition_fn = (
            older_df.coalesce
            if num_files <= older_df.rdd.getNumPartitions()
            else older_df.repartition
        )
        partitions = {
            _FOLDED: repartition_fn(num_files),
            str(latest_id): df.filter(F.col(BATCH_ID) == latest_id),
        }
        self._versions(table).write_partitions("load", partitions)
        return CompactionStats(files_before, self._file_count(table))

    def owner(self, table: Table) -> str | None:
        return Folder(self.spark, f"{self.root}/{table.name}").note(_OWNER)

    def set_owner(self, table: Table, run_id: str) -> None:
        Folder(self.spark, f"{self.root}/{table.name}").write_note(_OWNER, run_id)

    def _file_count(self, table: Table) -> int:
        return Folder(self.spark, self._current(table)).count(
            "{*.parquet,load=*/*.parquet}"
        )

    def _versions(self, table: Table) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{table.name}", table.schema)

    def _current(self, table: Table) -> str:
        versions = self._versions(table)
        latest = versions.latest()
        if latest is None:
            raise FileNotFoundError(f"there is no table {table.name} under {self.root}")
        return versions.path_of(latest)


def _glob_numbers_below(end: int) -> str:
    """Build a compact glob matching the integers in ``[0, end)`` without enumerating them."""
    digits = str(end)
    shorter_patterns = ["[0-9]" * length for length in range(1, len(digits))]
    same_length_patterns = [
        f"{digits[:i]}[0-{int(digit) - 1}]" + "[0-9]" * (len(digits) - i - 1)
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return "{" + ",".join(shorter_patterns + same_length_patterns) + "}"
