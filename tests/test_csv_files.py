"""Tests for reading CSV files. All malformed cells and lines are synthetic."""

import os
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from callyield.bank import SUBSCRIBED
from callyield.plans import ingestion, publishing, sql_parts
from callyield.sources.csv_files import CsvFiles
from callyield.streaming.job import AppendOnlyView
from tests.comparison import assert_matches_sql, assert_rows_equal, run_sql
from tests.plain_data import group_by

TYPE_INFERENCE_CASES = [
    (["+7", "007", "-2147483648", "0000000000002147483647"], "int"),
    (["1", "2147483648", "-9223372036854775808"], "bigint"),
    (["1", "9223372036854775808"], "decimal(19,0)"),
    (["-000" + "9" * 38], "decimal(38,0)"),
    (["9" * 39], "double"),
    (["1", ".5", "5.", "-1E+3"], "double"),
    (["TRUE", "false"], "boolean"),
    (["2024-02-29"], "date"),
    (
        ["2024-02-29", "2025-03-09T02:30+05:45", "2025-03-09T02:30:00.000001Z"],
        "timestamp",
    ),
    (["2025-02-29"], "string"),
    (["1", "true"], "string"),
    (["1", " 2"], "string"),
    (["1", "2 "], "string"),
    (["1", "٥"], "string"),
    (["1.5", "NaN"], "string"),
    (["1d"], "string"),
    (['""'], "string"),
]


@pytest.fixture
def files(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()

    def write_csv_files(*contents: str, separator: str = ",") -> CsvFiles:
        for i, text in enumerate(contents):
            (export_dir / f"day {i}.csv").write_bytes(text.encode())
        return CsvFiles(spark, str(export_dir), separator)

    return write_csv_files


def test_infers_narrowest_type_for_each_column(files):
    header = ",".join(f"c{i}" for i in range(len(TYPE_INFERENCE_CASES)))
    lines = [
        "," * i + cell
        for i, (cells, _) in enumerate(TYPE_INFERENCE_CASES)
        for cell in cells
    ]
    csv_source = files(
        "\n".join([header, *lines[::2]]), "\n".join([header, *lines[1::2]])
    )
    inferred_types = [
        field.dataType.simpleString() for field in csv_source.infer_schema()
    ]
    assert inferred_types == [data_type for _, data_type in TYPE_INFERENCE_CASES]


def test_integer_parsing_accepts_only_optional_sign_and_digits(files):
    valid_cells = {"5": 5, "+5": 5, "-05": -5, '"5"': 5, "2147483647": 2**31 - 1}
    invalid_cells = [
        " 5",
        "5 ",
        "\t5",
        "5.",
        "5.0",
        "1e2",
        "1 250",
        "5L",
        "0x5",
        "٥",
        "1٥1",
        "-",
        "+-5",
    ]
    cells = [*valid_cells, *invalid_cells, "2147483648"]
    csv_source = files(
        "\n".join(["n,at", *(f"{cell},{i}" for i, cell in enumerate(cells))])
    )
    expected = [(valid_cells.get(cell), i) for i, cell in enumerate(cells)]
    assert_rows_equal(csv_source.read(StructType.fromDDL("n int, at int")), expected)


def test_random_cells_round_trip(files):
    rng = random.Random(4)
    lines = ["a,b,c"]
    expected = []
    for _ in range(3000):
        cells = [
            "".join(rng.choices("abé#;' ,\"", k=rng.randrange(4)))
            for _ in range(rng.randint(2, 4))
        ]
        quote_flags = [
            bool({",", '"'} & set(cell)) or rng.random() < 0.3 for cell in cells
        ]
        escaped = (cell.replace('"', '\\"') for cell in cells)
        lines.append(
            ",".join(
                f'"{c}"' if q else c for c, q in zip(escaped, quote_flags, strict=True)
            )
        )
        record = [cell or None for cell in [*cells, ""][:3]]
        expected.append(
            (*record, lines[-1], None if len(cells) == 3 else "wrong_width")
        )

    csv_source = files("\n".join(lines))
    schema = StructType.fromDDL("a string, b string, c string")
    assert_rows_equal(csv_source.read(schema), [row[:3] for row in expected])
    assert_rows_equal(
        csv_source.read(schema).select("c"), [row[2:3] for row in expected]
    )
    assert_rows_equal(
        csv_source.checked_lines(schema).select("record.*", "line_text", "reason"),
        expected,
    )


def test_preserves_decimal_boolean_date_and_timestamp_values(files):
    csv_source = files(
        f"a;b;c;d\r\n{10**20 + 1};True;0001-01-01;2025-03-09T02:30\r\n", separator=";"
    )
    expected = [
        (0, Decimal(10**20 + 1), True, date(1, 1, 1), datetime(2025, 3, 9, 2, 30))
    ]
    assert_rows_equal(csv_source.read_numbered(), expected)


def test_renames_empty_and_duplicate_headers(files):
    csv_source = files("", "\n  \n", '\n"a, b",x,,X,y.z\n1,2,3,4,5\n')
    assert csv_source.header() == ["a, b", "x", "", "X", "y.z"]
    assert csv_source.infer_schema().names == ["a, b", "x1", "_c2", "X3", "y.z"]
    assert_rows_equal(csv_source.read(), [(1, 2, 3, 4, 5)])


def test_allows_metadata_column_names_except_row_id(files):
    csv_source = files("file_name,source_file,cell_0\na,b,c")
    assert_rows_equal(csv_source.read_numbered(), [(0, "a", "b", "c")])
    with pytest.raises(ValueError, match="row_id is reserved"):
        csv_source.read_numbered(names=["Row_Id"])


def test_rejects_files_without_header(files):
    with pytest.raises(ValueError, match="no CSV header"):
        files("\n").infer_schema()


def test_lines_are_numbered_in_order_across_files_and_splits(files, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    row_ranges = [
        range(0, 3),
        range(3, 2000),
        range(2000, 2000),
        range(2000, 2040),
        range(2040, 2500),
    ]
    csv_source = files(
        *("\n".join(["n", *map(str, row_range), "", " "]) for row_range in row_ranges)
    )
    assert_rows_equal(csv_source.read_numbered(), [(i, i) for i in range(2500)])


def test_stream_reads_new_file_with_old_mtime(files, tmp_path):
    csv_source = files("n\n1")
    view = AppendOnlyView(
        csv_source.stream(StructType.fromDDL("n int")), str(tmp_path / "copy")
    )
    view.catch_up()
    backdated_file = tmp_path / "export" / "old.csv"
    backdated_file.write_text("n\n2")
    os.utime(backdated_file, (86_400, 86_400))
    view.catch_up()
    assert_rows_equal(view.result(), [(1,), (2,)])


def test_ingest_with_published_schema_loses_no_values(spark, data_dir):
    column_stats_df = ingestion.ingest_by_published_schema(spark, data_dir)
    types_df = column_stats_df.select("source", "position", "column_name", "data_type")
    assert_matches_sql(types_df, publishing.INFER_CSV_SCHEMA_SQL, data_dir)

    def parse_timestamp(cell: str) -> datetime:
        timestamp = datetime.fromisoformat(cell)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

    parsers = dict.fromkeys(["int", "bigint", "decimal"], int)
    parsers |= {"double": float, "boolean": str.lower, "timestamp": parse_timestamp}
    for source, columns in group_by(column_stats_df.collect(), "source").items():
        source_table = run_sql(
            f"FROM ({sql_parts.csv_cells(source)}) WHERE NOT is_header", data_dir
        )
        lines = source_table["cells"].to_pylist()
        for column in columns:
            pos = column.position
            cells = [
                cell
                for line in lines
                for cell in line[pos - 1 : pos]
                if cell is not None
            ]
            distinct_values = set(map(parsers.get(column.data_type, str), cells))
            assert column[-3:] == (len(lines), len(cells), len(distinct_values))
