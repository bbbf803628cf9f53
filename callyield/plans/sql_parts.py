"""DuckDB SQL fragments shared by the ``_SQL`` constants."""

from collections.abc import Iterable

from pyspark.sql.types import IntegerType

from callyield import bank

INT_FIELDS = [
    field.name for field in bank.RECORD_SCHEMA if field.dataType == IntegerType()
]
WIRE_COLUMNS = ", ".join(f'"{name}"' for name in bank.RECORD_SCHEMA.names)
STORED_COLUMNS = ", ".join(bank.STORED_RECORD_SCHEMA.names)
STORED_AS_WIRE = ", ".join(
    f'{stored} AS "{wire}"'
    for stored, wire in zip(
        bank.STORED_RECORD_SCHEMA.names, bank.RECORD_SCHEMA.names, strict=True
    )
)
EMPTY_RECORD = " AND ".join(
    f"{name} IS NULL" for name in bank.STORED_RECORD_SCHEMA.names
)

YES = "count(*) FILTER (deposit = 'yes')"
COUNTS = f"count(*) AS total, {YES} AS yes_count"
RATES = f"{COUNTS}, {YES} / count(*) AS yes_rate"


def parse_integer(expr: str, sql_type: str = "INTEGER") -> str:
    """Build SQL to parse an optionally signed integer, yielding null if invalid or out of range."""
    return f"IF(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS {sql_type}), NULL)"


def unpivot_fields(table: str, fields: Iterable[str], keep: str = "deposit") -> str:
    """Build SQL to unpivot ``fields`` into ``field`` and ``label``, plus the ``keep`` columns."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS field, {name} AS label, {keep} FROM {table}"
        for name in fields
    )


def csv_cells(table: str) -> str:
    """Build SQL to split non-blank archived lines into ``cells``, with an ``is_header`` flag."""
    return rf"""
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        [nullif(IF(cell LIKE '"%', replace(cell[2:-2], '\"', '"'), cell), '')
         FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS cells
    FROM {table} WHERE trim(line_text, ' ') <> ''"""


def _csv_field(position: int, name: str) -> str:
    cell = f"cells[{position}]"
    return f'{parse_integer(cell) if name in INT_FIELDS else cell} AS "{name}"'


def _message_field(name: str) -> str:
    as_int = parse_integer(f"CAST(json_extract(doc, '$.{name}') AS VARCHAR)")
    as_text = f"json_extract_string(doc, '$.{name}')"
    return f'{as_int if name in INT_FIELDS else as_text} AS "{name}"'


# CTE of the call-record export's data lines, cast to the declared types.
EXPORT = f"""export AS (
    SELECT file_id, line_no, cells,
        {", ".join(_csv_field(pos, name) for pos, name in enumerate(bank.RECORD_SCHEMA.names, start=1))}
    FROM ({csv_cells("bank_csv_lines")}) WHERE NOT is_header)"""

# CTE of captured messages with UTC timestamps, the JSON object ``doc`` (if valid) and its fields.
MESSAGES = f"""messages AS (
    SELECT *, {", ".join(map(_message_field, bank.RECORD_SCHEMA.names))}
    FROM (
        SELECT msg_partition, msg_offset, msg_value,
            make_timestamp(epoch_us(msg_ts)) AS msg_ts,
            make_timestamp(epoch_us(append_ts)) AS append_ts,
            IF(json_valid(text) AND regexp_matches(text, '^\\s*[{{]'), text, NULL) AS doc
        FROM (SELECT *, decode(msg_value, 'replace') AS text FROM topic_messages)))"""

# CTE of the top-level JSON members of each distinct parseable message. Must follow MESSAGES.
MEMBERS = f"""members AS (
    SELECT *, CASE
        WHEN field NOT IN {tuple(bank.RECORD_SCHEMA.names)} THEN 'unknown_field'
        WHEN json_type IN ('null', IF(field IN {tuple(INT_FIELDS)}, 'integer', 'string'))
            THEN 'expected'
        ELSE 'wrong_type' END AS status
    FROM (
        SELECT msg_partition, msg_offset, append_ts, key AS field, CAST(value AS VARCHAR) AS text,
            CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
                WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer'
                ELSE 'fraction' END AS json_type
        FROM (SELECT DISTINCT msg_partition, msg_offset, append_ts, doc FROM messages),
            json_each(doc)))"""

# CTE that unions the five input log tables without deduplicating.
LOG_ROWS = """log_rows (log_name, table_name, batch_id, label, deposit, n, yes_count) AS (
    SELECT 'job_log', 'deposit_by_job', batch_id, job, NULL, nb_depots, NULL FROM job_log
    UNION ALL SELECT 'marital_log', 'deposit_by_marital', batch_id, marital, NULL, nb_depots, NULL
    FROM marital_log
    UNION ALL SELECT 'education_log', 'deposit_by_education', batch_id, education, NULL, nb_depots,
        NULL FROM education_log
    UNION ALL SELECT 'contact_log', 'yes_rate_by_contact', batch_id, contact, NULL, total, yes_count
    FROM contact_log
    UNION ALL SELECT 'housing_log', 'deposit_by_housing', batch_id, housing, deposit, nb, NULL
    FROM housing_log)"""


def metric_rows(source: str, per: str = "") -> str:
    """Build SQL to union the five metrics of ``source``, optionally also grouped by ``per``."""
    per = f"{per}, " if per else ""
    positive_counts_sql = " UNION ALL ".join(
        f"""SELECT '{metric.name}', {per}{metric.keys[0]}, NULL, count(*), NULL, NULL
        FROM {source} WHERE deposit = 'yes' GROUP BY {per}{metric.keys[0]}"""
        for metric in (bank.BY_JOB, bank.BY_MARITAL, bank.BY_EDUCATION)
    )
    return f"""
    SELECT 'yes_rate_by_contact' AS table_name, {per}contact AS label,
        CAST(NULL AS VARCHAR) AS deposit, total AS n, yes_count, yes_rate
    FROM (SELECT {per}contact, {RATES} FROM {source} GROUP BY {per}contact)
    UNION ALL SELECT 'deposit_by_housing', {per}housing, deposit, count(*), NULL, NULL
    FROM {source} GROUP BY {per}housing, deposit
    UNION ALL {positive_counts_sql}"""


# Dashboard figures query. Requires relations ``raw`` and ``totals`` (with the metric_rows schema).
FIGURES = """
    SELECT 'volume' AS figure, format('{:,}', count(*)) AS label, CAST(NULL AS VARCHAR) AS deposit,
        count(*) AS n, CAST(NULL AS DOUBLE) AS ratio, CAST(NULL AS BIGINT) AS sort_pos
    FROM raw
    UNION ALL
    SELECT 'job', label, NULL, n, NULL, row_number() OVER (ORDER BY n DESC, label NULLS FIRST)
    FROM totals WHERE table_name = 'deposit_by_job'
    UNION ALL
    SELECT replace(table_name, 'deposit_by_', ''), label, NULL, n,
        n / nullif(sum(n) OVER (PARTITION BY table_name), 0), NULL
    FROM totals WHERE table_name IN ('deposit_by_marital', 'deposit_by_education')
    UNION ALL
    SELECT 'contact', label, NULL, n, yes_count / nullif(n, 0), NULL
    FROM totals WHERE table_name = 'yes_rate_by_contact'
    UNION ALL (
        WITH cells AS (
            SELECT label, deposit, n FROM totals
            WHERE table_name = 'deposit_by_housing' AND label IS NOT NULL AND deposit IS NOT NULL),
        grid AS (
            SELECT DISTINCT label, unnest((SELECT list(DISTINCT deposit) FROM cells)) AS deposit
            FROM cells)
        SELECT 'housing', label, deposit, coalesce(n, 0), NULL, NULL
        FROM grid LEFT JOIN cells USING (label, deposit))"""
