"""A small synthetic campaign dataset covering the edge cases that the table schemas allow."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from callyield import bank
from callyield.sources.tables import HISTORY_SCHEMA, LOG_TABLES

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
UNICODE_NOTE = "asked us to call back after the harvest, «plus tard» 🌾 " * 3
FLAGS = ["yes"] * 4 + ["no"] * 4 + ["YES", "", None]

FIELD_CHOICES = {
    "age": [17, 18, 25, 33, 33, 41, 58, 64, 77, 120, 999, None],
    "job": [
        *["clerk"] * 10,
        *["nurse"] * 4,
        *[
            "Clerk ",
            "clark",
            "clarks",
            "cook",
            "cool",
            "",
            " ",
            "null",
            "café",
            "café",
        ],
        *[
            "～",
            "😀",
            'so-called "adviser", part-time',
            UNICODE_NOTE,
            UNICODE_NOTE.replace("🌾", "x", 1),
            None,
        ],
    ],
    "marital": ["married", "married", "single", "single ", "", None],
    "education": ["primary", "secondary", "secondary", "lycée", None],
    "default": FLAGS,
    "balance": [INT_MIN, INT_MAX, None, *[0] * 12, *range(-300, 3000, 150)],
    "housing": FLAGS,
    "loan": FLAGS,
    "contact": [
        *["cellular"] * 4,
        "telephone",
        "telephone",
        "unknown",
        "null",
        "",
        None,
    ],
    "day": [0, 1, 15, 29, 30, 31, 32, None],
    "month": ["jan", "feb", "apr", "may", "may", "dec", "MAY", "", None],
    "duration": [-1, 0, INT_MAX, None, *range(10, 900, 45)],
    "campaign": [0, 1, 1, 2, 3, 7, INT_MAX, None],
    "pdays": [-2, -1, -1, 90, 400, None],
    "previous": [-1, 0, 0, 3, None],
    "poutcome": ["unknown", "unknown", "failure", "success", None],
    "deposit": ["yes"] * 3 + ["no"] * 7 + [" yes", "YES", None],
}

MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"ping",
    b"null",
    b"17",
    b'"text"',
    b"\x00\xff\xfe",
    b'[{"age":1,"deposit":"yes"}]',
    b'{"deposit":"yes","job":"cle',
    b'{"deposit":"yes","job":{"code":}}',
    b"{}",
    b' {\n "job" : "cl\\u0065rk", "deposit" : "yes" } ',
    b'{"age":"41","balance":1.5,"day":true,"pdays":3000000000,"deposit":"yes"}',
    b'{"deposit":true,"month":5,"job":{"code": 31},"contact":["cellular"]}',
    b'{"deposit":"maybe","previous":1e2,"duration":2.0}',
    b'{"Deposit":"yes","earlier":{"deposit":"yes"},"a.b":null,"":1,"job":null}',
    b'{"serial":123456789012345678901234567890123456789012,"deposit":"no","job":"a\\"\\\\"}',
]

MALFORMED_LINES = [
    "",
    "   ",
    ",,,,,,,,,,,,,,,,",
    "41",
    "#41,clerk",
    '"41","clerk","","","no","007","yes","no","cellular","+5","may","1","1","-1","0","x","yes"',
    "41,clerk,single,primary,no,n/a,yes,no,cellular,5,may,1,1,4294967295,0,x,yes",
    "41,clerk,single,primary,no,1 250,yes,no,cellular,5,may,1,1,-1,0,x,yes,call back",
    "41, clerk ,single,primary,no,310.75,yes,no,cellular,٥,may,1,1,-1,0,x,no,,",
    "41,clerk,single,primary,no,12,yes,no,cellular, 5,may,1,1,-1,0,x,",
]

DEPOSIT_LINES = [
    "",
    "deposit_no,account_ref,term_months,amount,auto_renew,opened_on,signed_at,remark",
    "4294967296,9999999999999999999999,12,0.1,TRUE,2024-02-29,2025-03-09T23:59:59.000001-03:30,",
    '-1,-1000000000000000000001,+6,1e3,False,1999-12-31,2025-03-10T00:00:00Z," a, \\"b\\" é "',
    "7,0000000000000000000007,3,2400,true,2025-03-01,2025-03-09T02:30:00.123456,null",
    "7,0000000000000000000007,3,2400,true,2025-03-01,2025-03-09T02:30:00.123456,null",
    ",,,,,,,",
    "8",
]

# Inter-arrival gaps on both sides of the thresholds used by the streaming jobs.
MICROSECOND = timedelta(microseconds=1)
ARRIVAL_GAPS = [
    *[timedelta(0), timedelta(seconds=1)] * 4,
    timedelta(seconds=30),
    timedelta(seconds=30) + MICROSECOND,
    timedelta(minutes=10),
    timedelta(minutes=10) + MICROSECOND,
    timedelta(hours=1),
]
TWO_HOURS = timedelta(hours=2)
DELAYS = [*[timedelta(0)] * 8, TWO_HOURS, TWO_HOURS + MICROSECOND, timedelta(days=2)]


def build_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    records = [_make_record(rng) for _ in range(700)]
    return {
        "bank_records": _make_history_table(rng, records),
        "topic_messages": _messages(rng),
        "bank_csv_lines": _make_export_table(rng, records),
        "deposit_csv_lines": _make_lines_table({3: DEPOSIT_LINES}),
        "events": _make_events_table(rng),
        **{name: _make_log_table(rng, metric) for metric, name in LOG_TABLES.items()},
        "trial_records": _make_history_table(rng, records),
    }


def _make_record(rng: random.Random) -> dict:
    record = {name: rng.choice(values) for name, values in FIELD_CHOICES.items()}
    if (
        record["poutcome"] == "success"
        and record["deposit"] == "no"
        and rng.random() < 0.6
    ):
        record["deposit"] = "yes"
    return record


def _make_history_table(rng: random.Random, records: list[dict]) -> pa.Table:
    multiline_record = {**records[1], "job": "two\nlines\tand \\"}
    rows = [*records[50:], *records[100:140], *[records[99]] * 300, multiline_record]
    rows += [dict.fromkeys(FIELD_CHOICES)] * 30
    ids = rng.sample(range(-(2**61), 2**61), len(rows) - 2) + [-(2**63), 2**63 - 1]
    history_rows = [
        dict(zip(HISTORY_SCHEMA.names, (record_id, *row.values()), strict=True))
        for record_id, row in zip(ids, rows, strict=True)
    ]
    return pa.Table.from_pylist(history_rows, to_arrow_schema(HISTORY_SCHEMA))


def _messages(rng: random.Random) -> pa.Table:
    offsets = {0: -70, 1: 2**40, 7: 0}
    now = datetime(2025, 3, 8, 22, tzinfo=UTC)
    value = b"ping"
    rows = []
    for _ in range(900):
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choices([1, 2, 64, 5_000_000_000], [150, 2, 1, 1])[0]
        now += rng.choice(ARRIVAL_GAPS)
        fields = {
            name: field
            for name, field in _make_record(rng).items()
            if field is not None
        }
        payloads = [json.dumps(fields).encode(), rng.choice(MALFORMED_MESSAGES), value]
        value = rng.choices(payloads, [5, 2, 3])[0]
        rows.append(
            (offsets[partition], partition, now - rng.choice(DELAYS), now, None, value)
        )
    rows += [*rng.sample(rows, 60), *[rows[450]] * 200]
    rng.shuffle(rows)
    timestamp_type = pa.timestamp("us", "UTC")
    types = [
        pa.int64(),
        pa.int64(),
        timestamp_type,
        timestamp_type,
        pa.binary(),
        pa.binary(),
    ]
    names = [
        "msg_offset",
        "msg_partition",
        "msg_ts",
        "append_ts",
        "msg_key",
        "msg_value",
    ]
    return pa.table(list(map(pa.array, zip(*rows, strict=True), types)), names)


def _make_export_table(rng: random.Random, records: list[dict]) -> pa.Table:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '\\"') + '"' if "," in text else text

    def make_csv_lines(file_records: list[dict]) -> list[str]:
        lines = [
            ",".join(map(format_csv_field, record.values())) for record in file_records
        ] + MALFORMED_LINES
        return [header, *rng.sample(lines, len(lines))]

    header = ",".join(bank.RECORD_SCHEMA.names)
    return _make_lines_table(
        {
            -4: ["", "  "],
            2: ["", " ", *make_csv_lines(records[:600])],
            9: [header],
            10: make_csv_lines(records[90:500] + records[90:120]),
        }
    )


def _make_lines_table(files: dict[int, list[str]]) -> pa.Table:
    rows = [
        {"file_id": file_id, "line_no": 1000 * position - 5000, "line_text": text}
        for file_id, lines in files.items()
        for position, text in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows[::-1])


def _make_log_table(rng: random.Random, metric) -> pa.Table:
    schema = bank.outputs().log(metric).schema
    rows = []
    for batch_id in rng.sample(range(-3, 120, 3), 35):
        groups = [
            tuple(rng.choice(FIELD_CHOICES[key]) for key in metric.keys)
            for _ in range(5)
        ]
        for group in dict.fromkeys(groups):
            total = rng.choice([0, 1, 1, 7, 400, 5_000_000_000])
            positives = rng.randint(0, total)
            values = (batch_id, *group, total, positives, positives / max(total, 1))
            rows += [dict(zip(schema.names, values, strict=False))] * rng.choice(
                [1, 1, 1, 2, 3]
            )
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _make_events_table(rng: random.Random) -> pa.Table:
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    rows = [
        {
            "event_id": rng.randrange(5),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([None, 1, 1, 1, rng.randrange(30)]),
            "event_type": rng.choice(["purchase", "Purchase", "view", None]),
            "value": rng.choice([0.1, float("nan"), float("inf"), None]),
            "props": rng.choice(['{"k": 1}', None]),
        }
        for _ in range(80)
    ]
    return pa.Table.from_pylist(rows)
