"""Streaming file source that monitors a directory for new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default, Spark silently skips files last modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"


def file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataStreamReader:
    """Create a recursive stream reader that reads each file exactly once, regardless of age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    return reader.options(**{name: limit for name, limit in limits.items() if limit})
