"""Tests for output tables, table versioning and scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from callyield.concurrency import run_concurrently
from callyield.storage import versioned
from callyield.storage.database import Database, DatabaseStore
from callyield.storage.folders import Folder, OwnedFolder
from callyield.storage.scratch import (
    materialize,
    scratch_path,
    get_checkpoint_root,
    short_lived_scratch,
)
from callyield.storage.stores import CompactionStats, ParquetStore, Table
from callyield.storage.versioned import VersionedTable
from tests.comparison import assert_rows_equal
from tests.crashes import get_file_mtimes
from tests.executions import executed_plans

TEXTS = [None, "", "trailing ", "two\nlines", "é é 🌾", "long " * 10_000]


@pytest.fixture
def notes(spark):
    return spark.createDataFrame(enumerate(TEXTS), "order bigint, default string")


@pytest.fixture
def table(notes):
    return Table("notes", notes.schema)


def test_declare_creates_empty_typed_table_and_is_idempotent(store, table, notes):
    assert not store.exists(table)
    store.declare(table)
    assert store.stored_schema(table).simpleString() == table.schema.simpleString()
    assert not store.has_rows(table)

    store.put_batch(table, 4, notes)
    store.declare(table)
    assert_rows_equal(store.read(table), [(4, *note) for note in enumerate(TEXTS)])


def test_put_batch_overwrites_only_rows_with_same_batch_id(store, table, notes):
    store.declare(table)
    store.put_batch(table, 1, notes.filter("order = 0"))
    store.put_batch(table, 10, notes)
    store.put_batch(table, 10, notes.filter("order = 1"))
    assert_rows_equal(store.read(table), [(1, 0, None), (10, 1, "")])


def test_replace_allows_schema_change(spark, store, table):
    store.declare(table)
    df = spark.range(2).selectExpr("id AS batch_id", "id / 2 AS share")
    new_table = Table(table.name, df.drop("batch_id").schema)
    store.replace(new_table, df)
    assert_rows_equal(store.read(new_table), [(0, 0.0), (1, 0.5)])


def test_missing_table_error_includes_table_name(store, table):
    with pytest.raises(FileNotFoundError, match="no table notes"):
        store.read(table)


def test_batch_id_column_name_is_reserved(spark):
    with pytest.raises(ValueError, match="reserved"):
        Table("notes", StructType.fromDDL("Batch_Id int"))


def test_put_batch_leaves_no_duplicates_after_task_retry(
    spark, table, notes, monkeypatch
):
    database = Database.embedded(spark)
    store = DatabaseStore(database)
    store.declare(table)
    original_write = database.write
    retry_row_counts = [1]

    def write_with_simulated_retry(df, name, mode):
        original_write(df, name, mode)
        if retry_row_counts:
            original_write(df.limit(retry_row_counts.pop()), name, mode)

    monkeypatch.setattr(database, "write", write_with_simulated_retry)
    store.put_batch(table, 0, notes)
    assert_rows_equal(store.read(table), [(0, *note) for note in enumerate(TEXTS)])


def test_compaction_uses_target_file_size_and_is_idempotent(spark, tmp_path):
    df = spark.range(6_000, numPartitions=1).selectExpr(
        "id % 30 batch_id", "sha1(string(id)) s"
    )
    table = Table("wide", df.select("s").schema)
    store = ParquetStore(spark, str(tmp_path))
    store.replace(table, df, retryable=range(30))
    assert store.compact(table, file_bytes=100_000) == CompactionStats(30, 4)
    mtimes_before = get_file_mtimes(tmp_path)
    assert store.compact(table, file_bytes=100_000) == CompactionStats(4, 4)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows_equal(store.read(table), df.collect())


@pytest.mark.parametrize("end", [0, 1, 10, 23, 100, 105])
def test_batches_before_reads_only_earlier_batches(spark, tmp_path, end):
    df = spark.range(0, 110, numPartitions=1).selectExpr("id AS batch_id", "id")
    table = Table("ids", df.select("id").schema)
    store = ParquetStore(spark, str(tmp_path))
    batch_ids = [0, *range(max(1, end - 2), end + 2)]
    store.replace(table, df.filter(df.id.isin(batch_ids)), retryable=batch_ids)
    assert_rows_equal(
        store.batches_before(table, end), [(i, i) for i in batch_ids if i < end]
    )


def test_database_reads_jdbc_settings_from_spark_conf(spark, settings):
    # The URL and credentials are dummy values.
    jdbc_options = {
        "url": "jdbc:postgresql://db.example/calls",
        "user": "ann",
        "password": "made-up",
    }
    settings(
        {f"spark.callyield.jdbc.{name}": value for name, value in jdbc_options.items()}
    )
    settings({"spark.callyield.jdbc.writers": 3})
    database = Database.from_settings(spark)
    assert (database.url, database.writers) == (jdbc_options.pop("url"), 3)
    assert jdbc_options.items() <= database.options.items()


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint")
    versioned_table.write(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="cut short"):
        versioned_table.write(
            spark.range(50).selectExpr(
                "IF(id < 49, id, raise_error('cut short')) AS id"
            )
        )
    assert_rows_equal(versioned_table.read(), [(0,), (1,)])
    versioned_table.write(spark.range(1))
    assert_rows_equal(versioned_table.read(), [(0,)])


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path, settings):
    settings({versioned.RETENTION_CONF: 2})
    VersionedTable(spark, str(tmp_path), "id bigint").write(spark.range(1))
    later_run = VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(4):
        later_run.write(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v0", "v3", "v4"]
    assert list(versioned.superseded_versions(Folder(spark, str(tmp_path)))) == [
        f"{tmp_path}/v0"
    ]
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_short_lived_scratch_cleans_up_only_its_own_files(spark):
    long_lived_df = materialize(spark.range(3))
    scratch_root = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    mtimes_before = get_file_mtimes(scratch_root)
    with short_lived_scratch(spark):
        temp_dfs = run_concurrently(spark, [lambda: materialize(spark.range(5))] * 2)
        assert [df.count() for df in temp_dfs] == [5, 5]
    assert get_file_mtimes(scratch_root).keys() <= mtimes_before.keys()
    assert long_lived_df.count() == 3


def test_cluster_requires_checkpoint_dir_and_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(spark)
    with pytest.raises(RuntimeError, match="spark.callyield.jdbc.url"):
        Database.from_settings(spark)

    conf_values = {"spark.checkpoint.dir": "hdfs:///shared"}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: conf_values[key]
    )
    assert get_checkpoint_root(spark) == "hdfs:///shared"


def test_compaction_does_not_sort_rows(spark, tmp_path):
    df = spark.range(6_000).selectExpr("id % 3 AS batch_id", "id")
    table = Table("ids", df.select("id").schema)
    store = ParquetStore(spark, str(tmp_path))
    store.replace(table, df, retryable=range(3))
    with executed_plans(spark) as plans:
        store.compact(table, file_bytes=10**6)
    assert any("WriteFiles" in plan for plan in plans)
    assert not any("Sort" in plan for plan in plans)
    assert_rows_equal(store.read(table), df.collect())


def test_interrupted_compaction_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    df = spark.range(40, numPartitions=1).selectExpr("id % 4 AS batch_id", "id")
    table = Table("ids", df.select("id").schema)
    store = ParquetStore(spark, str(tmp_path))
    store.replace(table, df.filter("batch_id < 3"), retryable=range(3))

    def fail_marker_write(folder, name):
        raise OSError("cut short")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut short"):
        patch.setattr(Folder, "mark", fail_marker_write)
        store.compact(table, file_bytes=10**6)
    assert all("/v0/" in path for path in store.read(table).inputFiles())
    assert_rows_equal(store.read(table), df.filter("batch_id < 3").collect())

    store.put_batch(table, 3, df.filter("batch_id = 3"))
    assert store.compact(table, file_bytes=10**6) == CompactionStats(4, 2)
    assert_rows_equal(store.read(table), df.collect())
