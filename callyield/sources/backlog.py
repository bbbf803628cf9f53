"""Replay stored data to a streaming job in batches of files ("waves") to simulate live input."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.operators.ordered import key_ranges
from callyield.sources.csv_files import CsvFiles
from callyield.sources.file_stream import file_stream_reader
from callyield.sources.line_archive import restore_files
from callyield.storage.folders import Folder
from callyield.storage.scratch import scratch_path

WAVES = 3


@dataclass(frozen=True)
class Backlog:
    """Staged batches of files to be moved into the input directory of ``stream``."""

    waiting: Folder
    inbox: Folder
    stream: DataFrame

    @classmethod
    def of_rows(
        cls, df: DataFrame, order_by: str | None = None, waves: int = WAVES
    ) -> Backlog:
        """Stage a DataFrame for replay. ``order_by`` orders the waves and keeps ties together."""
        spark = df.sparkSession
        root = Folder(spark, scratch_path(spark, "backlog"))
        staging_dir = root / "waiting"
        input_dir = (root / "inbox").create()
        if order_by is None:
            wave_id = F.pmod(F.monotonically_increasing_id(), F.lit(waves))
        else:
            wave_id = key_ranges(df, [order_by], waves).number
        df.withColumn("wave", wave_id).write.partitionBy("wave").parquet(
            staging_dir.path
        )
        return cls(
            staging_dir,
            input_dir,
            file_stream_reader(spark, df.schema).parquet(input_dir.path),
        )

    @classmethod
    def of_csv_lines(
        cls, lines: DataFrame, schema: StructType, waves: int = WAVES
    ) -> Backlog:
        """Stage an archived export for replay as CSV files, streamed with ``schema``."""
        spark = lines.sparkSession
        root = Folder(spark, scratch_path(spark, "backlog"))
        staging_dir = root / "waiting"
        input_dir = (root / "inbox").create()
        restore_files(
            lines, staging_dir.path, {"wave": F.pmod("file_id", F.lit(waves))}
        )
        return cls(
            staging_dir, input_dir, CsvFiles(spark, input_dir.path).stream(schema)
        )

    def feed(self, process_available: Callable[[], None]) -> None:
        """Move each staged wave into the input directory and run the job after each move.

        The job runs once if nothing is staged. It is not running while files are moved, so it
        never reads a partial wave.
        """
        waves = [name for name in self.waiting.names() if name.startswith("wave=")]
        for wave in sorted(waves, key=lambda name: int(name.removeprefix("wave="))):
            (self.waiting / wave).move_to(self.inbox / wave.replace("=", "-"))
            process_available()
        if not waves:
            process_available()
