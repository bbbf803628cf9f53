"""Restore CSV files from an export archived as a table of lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.literals import isin_integers, literal_dataframe
from callyield.operators.ordered import KeyRanges, key_ranges
from callyield.sources.csv_files import CsvFiles
from callyield.storage.scratch import scratch_path


def restore_files(
    lines: DataFrame, path: str, partition_columns: Mapping[str, Column] | None = None
) -> None:
    """Write ``(file_id, line_no, line_text)`` rows as CSV files in ``path/file_id=<id>/``.

    A large file is split across tasks into numbered part files that each start with its header.
    ``partition_columns`` adds outer partition directories derived from ``file_id``.
    """
    partition_columns = dict(partition_columns or {})
    ranges = key_ranges(lines, ["file_id", "line_no"])
    non_blank_lines = lines.filter("trim(line_text) != ''")
    (
        non_blank_lines.withColumn("part", ranges.number)
        .unionByName(_repeated_headers(non_blank_lines, ranges))
        .repartitionById(ranges.count, "part")
        .withColumns(partition_columns)
        .sortWithinPartitions(*partition_columns, "file_id", "line_no")
        .select(*partition_columns, "file_id", "line_text")
        .write.partitionBy(*partition_columns, "file_id")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def restore_to_scratch(lines: DataFrame) -> CsvFiles:
    """Restore an archived export to scratch space as CSV files partitioned by ``file_id``."""
    spark = lines.sparkSession
    path = scratch_path(spark, "export")
    restore_files(lines, path)
    return CsvFiles(spark, path, file_column="file_id")


def _repeated_headers(lines: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Return a copy of the file's header for each range partition that starts mid-file.

    The range boundaries are safe to broadcast because :func:`key_ranges` limits their number.
    """
    boundary_rows = [
        (part, *boundary) for part, boundary in enumerate(ranges.cuts, start=1)
    ]
    boundaries = literal_dataframe(
        lines.sparkSession, boundary_rows, "part int, file_id bigint, cut_no bigint"
    )
    return (
        lines.filter(isin_integers("file_id", {file_id for file_id, _ in ranges.cuts}))
        .groupBy("file_id")
        .agg(
            F.expr("min(line_no) AS line_no"),
            F.expr("min_by(line_text, line_no) AS line_text"),
        )
        .join(F.broadcast(boundaries), "file_id")
        .filter("line_no < cut_no")
        .drop("cut_no")
    )
