"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from callyield.storage.folders import OwnedFolder

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a new folder for the life of the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="callyield-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted at exit."""
    scratch_dir = _scoped_folder.get() or _application_folder(spark)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so long-running jobs do not accumulate them."""
    folder = OwnedFolder(spark, scratch_path(spark, "block"))
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, in scratch storage by default, and read it back.

    This avoids recomputation when the result is reused or an executor is lost.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    with _lock:
        root = get_checkpoint_root(spark).rstrip("/")
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            folder = OwnedFolder(spark, f"{root}/callyield-{uuid.uuid4().hex}")
            folder.remove_at_exit()
            _application_folders[key] = folder.path
        return _application_folders[key]
