"""CSV files with headers: typed reads, schema inference, line validation and row numbering.

Blank lines are skipped and the first remaining line of each file is its header. Cells are
matched by position and never trimmed; empty and missing cells are null and extra cells are
dropped. Quoted cells may contain separators, and ``\\"`` escapes a quote. Spark logs a warning
for each file whose header differs from the expected names.
"""

import csv
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from callyield.functions.cells import (
    try_cast_cell,
    digit_count,
    compatible_type_mask,
    narrowest_type,
)
from callyield.functions.names import quoted
from callyield.operators.chunking import with_scan_row_id
from callyield.sources.file_stream import file_stream_reader

SOURCE_FILE = "source_file"


@dataclass(frozen=True)
class CsvFiles:
    """Reader for the CSV files at ``path``, which are identified and ordered by file path.

    For partition directories such as ``file_id=7``, set ``file_column`` to use that integer
    partition column instead of the path.
    """

    spark: SparkSession
    path: str
    separator: str = ","
    file_column: str | None = None

    def read(
        self, schema: StructType | None = None, with_source: bool = False
    ) -> DataFrame:
        """Read one record per data line. Cells that fail to cast become null; the row is kept.

        If no schema is given, it is inferred in a separate pass.
        """
        schema = schema or self.infer_schema()
        source_exprs = [self._source_file()] if with_source else []
        cells = self._cells(schema.names, *source_exprs)
        return cells.select(*cells.columns[: len(source_exprs)], *_cast_cells(schema))

    def stream(
        self, schema: StructType, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive anywhere under ``path``, parsed as in :meth:`read`."""
        reader = file_stream_reader(
            self.spark, _string_schema(schema.names), files_per_batch
        )
        lines = reader.csv(self.path, header=True, sep=self.separator)
        return lines.selectExpr(*_alias_by_position(schema.names)).select(
            *_cast_cells(schema)
        )

    def header(self) -> list[str]:
        """Return the header cells of the first file that has a non-blank line."""
        files = (
            self.spark.read.format("binaryFile").load(self.path).filter("length > 0")
        )
        sort_keys = [
            name for name in (self.file_column, "path") if name in files.columns
        ]
        while (
            first_file := files.select(*sort_keys).orderBy(*sort_keys).first()
        ) is not None:
            line = (
                self.spark.read.text(first_file.path)
                .filter("trim(value) != ''")
                .first()
            )
            if line is not None:
                return next(
                    csv.reader([line.value], delimiter=self.separator, escapechar="\\")
                )
            files = files.filter(F.col("path") != first_file.path)
        return []

    def infer_schema(self, names: Sequence[str] | None = None) -> StructType:
        """Infer each column's narrowest type across all files. ``names`` overrides the header."""
        names = self._names(names)
        return _infer_schema(self._cells(names), names)

    def read_numbered(
        self, schema: StructType | None = None, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the records with a consecutive ``row_id`` in file and line order.

        If no schema is given, it is inferred. Files are parsed once for numbering and inference.
        """
        names = self._names(names) if schema is None else schema.names
        if "row_id" in map(str.lower, names):
            raise ValueError(
                "the column name row_id is reserved; give a schema that renames it"
            )
        cells = self._cells(
            names,
            self._source_file(),
            "_metadata.file_name",
            "_metadata.file_block_start",
        )
        numbered = with_scan_row_id(
            cells, [SOURCE_FILE, "file_name", "file_block_start"]
        )
        return numbered.select(
            "row_id", *_cast_cells(schema or _infer_schema(numbered, names))
        )

    def checked_lines(self, schema: StructType) -> DataFrame:
        """Validate each data line against ``schema``.

        Returns ``source_file``, ``line_text``, the typed ``record`` and a ``reason``:
        ``wrong_width``, ``bad_number``, ``bad_value`` for other cast failures, or null if valid.
        """
        # A newline separator keeps lines unsplit while Spark still drops headers and blank lines.
        header = self.separator.join(schema.names)
        lines = self._cells([header], self._source_file(), sep="\n", quote="")
        parsed = F.from_csv(
            "line_text",
            _string_schema([*_cell_names(len(schema)), "misfit"]).simpleString(),
            {"sep": self.separator, "columnNameOfCorruptRecord": "misfit"},
        )
        cells = lines.toDF(SOURCE_FILE, "line_text").select(
            "*", F.inline(F.array(parsed))
        )

        reason = F.when(F.col("misfit").isNotNull(), "wrong_width")
        for cell, field in zip(_cell_names(len(schema)), schema, strict=True):
            if not isinstance(field.dataType, StringType):
                cast_failed = F.isnotnull(cell) & F.isnull(F.col("record")[field.name])
                is_numeric = isinstance(field.dataType, NumericType)
                reason = reason.when(
                    cast_failed, "bad_number" if is_numeric else "bad_value"
                )
        records = cells.withColumn("record", F.struct(*_cast_cells(schema)))
        return records.select(
            SOURCE_FILE, "line_text", "record", reason.alias("reason")
        )

    def _cells(
        self, names: Sequence[str], *metadata_exprs: str, **options: str
    ) -> DataFrame:
        """Select ``metadata_exprs``, followed by the cells as string columns named by position."""
        schema = _string_schema(names)
        if self.file_column:
            schema.add(self.file_column, LongType())
        reader = self.spark.read.schema(schema).options(header=True, sep=self.separator)
        return reader.csv(self.path, **options).selectExpr(
            *metadata_exprs, *_alias_by_position(names)
        )

    def _source_file(self) -> str:
        return f"{self.file_column or '_metadata.file_path'} AS {SOURCE_FILE}"

    def _names(self, names: Sequence[str] | None) -> list[str]:
        """Resolve column names, appending the position to empty or duplicate names."""
        names = self.header() if names is None else names
        if not names:
            raise ValueError(f"no CSV header found at {self.path}")
        name_counts = Counter(name.lower() for name in [*names, self.file_column or ""])
        return [
            (
                name
                if name and name_counts[name.lower()] == 1
                else f"{name or '_c'}{position}"
            )
            for position, name in enumerate(names)
        ]


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cell_names(num_columns: int) -> list[str]:
    return [f"cell_{position}" for position in range(num_columns)]


def _alias_by_position(names: Sequence[str]) -> list[str]:
    aliases = zip(names, _cell_names(len(names)), strict=True)
    return [f"{quoted(name)} AS {alias}" for name, alias in aliases]


def _cast_cells(schema: StructType) -> list[Column]:
    return [
        try_cast_cell(F.col(cell), field.dataType).alias(field.name)
        for cell, field in zip(_cell_names(len(schema)), schema, strict=True)
    ]


def _infer_schema(cells: DataFrame, names: Sequence[str]) -> StructType:
    cell = F.col("cell")
    column_stats = (
        cells.select(
            F.posexplode(F.array(*_cell_names(len(names)))).alias("position", "cell")
        )
        .filter(cell.isNotNull())
        .groupBy("position")
        .agg(F.bit_and(compatible_type_mask(cell)), F.max(digit_count(cell)))
    )
    types: dict[int, DataType] = {
        position: narrowest_type(type_mask, max_digits)
        for position, type_mask, max_digits in column_stats.collect()
    }
    return StructType(
        [
            StructField(name, types.get(pos, StringType()))
            for pos, name in enumerate(names)
        ]
    )
