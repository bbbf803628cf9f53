"""Output tables in a relational database, accessed over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import pairwise
from math import ceil
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callyield.session import get_conf_by_prefix
from callyield.storage.folders import Folder
from callyield.storage.scratch import materialize, scratch_path
from callyield.storage.stores import BATCH_ID, Store, Table

SETTINGS_PREFIX = "spark.callyield.jdbc."
MAX_CONNECTIONS = 8
MAX_WRITE_ATTEMPTS = 3
OWNERS_TABLE = "callyield_owners"
DEFAULT_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}


class Database:
    """JDBC client for a database with ANSI identifier quoting, such as PostgreSQL or Derby.

    ``options`` are Spark's JDBC options, including ``user`` and ``password``.
    ``readers`` and ``writers`` limit the concurrent connections per table. ``indexed`` adds a
    batch ID index to output tables, which avoids full scans in long runs but slows inserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        readers: int = MAX_CONNECTIONS,
        writers: int = MAX_CONNECTIONS,
        indexed: bool = True,
    ):
        self.spark = spark
        self.url = url
        self.options = {**DEFAULT_OPTIONS, **(options or {})}
        self.readers = readers
        self.writers = writers
        self.indexed = indexed

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Connect as the ``spark.callyield.jdbc.*`` settings say; without a URL, embed one."""
        options = get_conf_by_prefix(spark, SETTINGS_PREFIX)
        configured_url = options.pop("url", None)
        if not (url or configured_url):
            return cls.embedded(spark)
        readers, writers = (
            int(options.pop(name, MAX_CONNECTIONS)) for name in ("readers", "writers")
        )
        return cls(spark, url or configured_url, options, readers, writers)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-process Derby database. It opens no port, so it requires local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"executors cannot see an embedded database: set {SETTINGS_PREFIX}url"
            )
        db_dir = urlparse(
            Folder(spark, scratch_path(spark, "database")).create().path
        ).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        # Disable predicate pushdown: Derby stores strings as CLOBs, which it cannot compare.
        url = f"jdbc:derby:{db_dir}/data;create=true"
        return cls(spark, url, {"pushDownPredicate": "false"}, writers=4, indexed=False)

    def write(self, df: DataFrame, table: str, mode: str, **options: str) -> None:
        """Write ``df`` to a table using a Spark save mode, such as overwrite or append."""
        options = {**self.options, "numPartitions": str(self.writers), **options}
        df.write.jdbc(self.url, _quote_identifier(table), mode, options)

    def read(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``partition_col`` if given.

        Partitions have similar row counts even when the column's values are sparse.
        """
        quoted_table = _quote_identifier(table)
        bounds = (
            []
            if partition_col is None
            else self._balanced_cuts(quoted_table, _quote_identifier(partition_col))
        )
        if not bounds:
            return self.spark.read.jdbc(self.url, quoted_table, properties=self.options)
        column = _quote_identifier(partition_col)
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, quoted_table, predicates=predicates, properties=self.options
        )

    def exists(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            with closing(
                metadata.getTables(None, connection.getSchema(), table, None)
            ) as tables:
                while tables.next():
                    if tables.getString("TABLE_NAME") == table:
                        return True
        return False

    def execute(self, sql: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def rows(self, sql: str) -> list[tuple]:
        """Run a query and fetch all rows to the driver. Intended for small result sets."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(sql)
            col_indexes = range(1, result.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result.getObject, col_indexes))
                for _ in iter(result.next, False)
            ]

    def _balanced_cuts(self, table: str, column: str) -> list[int]:
        """Return the boundaries between balanced partitions. The database sorts only ``column``."""
        [(row_count,)] = self.rows(f"SELECT COUNT({column}) FROM {table}")
        sorted_sql = f"SELECT {column} AS v FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        numbered_sql = f"SELECT v, ROW_NUMBER() OVER () AS n FROM ({sorted_sql}) sorted"
        partition_size = max(1, ceil(row_count / self.readers))
        lower_bounds = self.rows(
            f"SELECT v FROM ({numbered_sql}) numbered WHERE MOD(n - 1, {partition_size}) = 0"
        )
        return sorted({value for (value,) in lower_bounds})[1:]

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Connect through Spark's JDBC dialect, which also finds jars added by ``--packages``."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "none"}
        )
        package = "org.apache.spark.sql"
        options = getattr(jvm, f"{package}.execution.datasources.jdbc.JDBCOptions")(
            settings
        )
        dialect = getattr(jvm, f"{package}.jdbc.JdbcDialects").get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            yield connection


class DatabaseStore(Store):
    """Output tables in a :class:`Database`."""

    def __init__(self, database: Database):
        self.spark = database.spark
        self.database = database

    def exists(self, table: Table) -> bool:
        return self.database.exists(table.name)

    def stored_schema(self, table: Table) -> StructType:
        return self.database.read(table.name).schema

    def read(self, table: Table) -> DataFrame:
        if not self.exists(table):
            raise FileNotFoundError(f"there is no table {table.name} in the database")
        return self.database.read(table.name, table.slice_by)

    def put_batch(self, table: Table, batch_id: int, df: DataFrame) -> DataFrame:
        """Stage the batch, delete any previous attempt, append it and verify the row count.

        A task that commits and then loses its executor is retried and inserts duplicate
        rows. The row count check detects this, and the batch is then rewritten.
        """
        batch_clause = f"FROM {_quote_identifier(table.name)} WHERE {_quote_identifier(BATCH_ID)} = {batch_id:d}"
        staged_df = materialize(table.conform(df, batch_id))
        expected_count = staged_df.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            self.database.execute(f"DELETE {batch_clause}")
            self.database.write(staged_df, table.name, "append")
            if self.database.rows(f"SELECT COUNT(*) {batch_clause}") == [
                (expected_count,)
            ]:
                return staged_df
        raise RuntimeError(
            f"{table.name}: batch {batch_id} does not hold its {expected_count} rows"
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        self.clear(table)
        self.database.write(table.conform(df), table.name, "append")

    def owner(self, table: Table) -> str | None:
        if not self.database.exists(OWNERS_TABLE):
            return None
        query = f"SELECT run_id FROM {_quote_identifier(OWNERS_TABLE)} WHERE table_name = {_text(table.name)}"
        return next((run_id for (run_id,) in self.database.rows(query)), None)

    def set_owner(self, table: Table, run_id: str) -> None:
        owners_table = _quote_identifier(OWNERS_TABLE)
        name_lit = _text(table.name)
        run_id_lit = _text(run_id)
        if not self.database.exists(OWNERS_TABLE):
            columns_ddl = (
                "table_name VARCHAR(255) PRIMARY KEY, run_id VARCHAR(255) NOT NULL"
            )
            self.database.execute(f"CREATE TABLE {owners_table} ({columns_ddl})")
        if self.owner(table) is None:
            self.database.execute(
                f"INSERT INTO {owners_table} VALUES ({name_lit}, {run_id_lit})"
            )
        else:
            self.database.execute(
                f"UPDATE {owners_table} SET run_id = {run_id_lit} WHERE table_name = {name_lit}"
            )

    def clear(self, *tables: Table) -> None:
        """Truncate each table, preserving indexes and grants, or recreate it if its schema differs.

        Tables are processed sequentially because concurrent DDL can deadlock on the catalog.
        """
        for table in tables:
            expected_schema = table.schema.simpleString()
            can_truncate = (
                self.exists(table)
                and self.stored_schema(table).simpleString() == expected_schema
            )
            self.database.write(
                self._no_rows(table),
                table.name,
                "overwrite",
                truncate=str(can_truncate),
            )
            if self.database.indexed and not can_truncate:
                index_name = _quote_identifier(f"{table.name}_by_batch")
                table_name = _quote_identifier(table.name)
                self.database.execute(
                    f"CREATE INDEX {index_name} ON {table_name} ({_quote_identifier(BATCH_ID)})"
                )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
