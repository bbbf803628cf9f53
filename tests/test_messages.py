"""Tests for message encoding, decoding and validation. All malformed messages are synthetic."""

import json
import random
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callyield.bank import SUBSCRIBED
from callyield.operators.messages import decode, encode, screen
from callyield.operators.topic_audits import detect_schema_drift
from tests.comparison import assert_rows_equal, to_sorted_rows

SCHEMA = "n int, s string, deposit string"

# Each case is (payload, decoded n, decoded s, rejection reason, rejected field).
CASES = [
    (b'{"n":1,"s":"a"}', 1, "a", None, None),
    (b' { "x" : {"n":2}, "s" : "\\u00e9 " } ', None, "é ", None, None),
    (b'{"N":1,"S":"a","n":null}', None, None, None, None),
    (b'{"s":"\xff"}', None, "�", None, None),
    (b'{"s":"5"}', None, "5", None, None),
    (b'{"s":"true","_flawed_text":"x"}', None, "true", None, None),
    (b'{"s":"{\\"a\\":1}"}', None, '{"a":1}', None, None),
    (b'{"s":""}', None, "", None, None),
    (b'{"s":"a","n":"1"}', None, "a", "wrong_type", "n"),
    (b'{"n":"","s":"a"}', None, "a", "wrong_type", "n"),
    (b'{"n":1.0,"s":"a"}', None, "a", "wrong_type", "n"),
    (b'{"n":{"s":"b"},"s":"a"}', None, "a", "wrong_type", "n"),
    (b'{"s":5,"n":3000000000}', None, "5", "wrong_type", "n"),
    (b'{"n":1,"s":-5}', 1, "-5", "wrong_type", "s"),
    (b'{"s":false,"deposit":"YES"}', None, "false", "wrong_type", "s"),
    (b'{"s":[1, {"a": "b"}]}', None, '[1,{"a":"b"}]', "wrong_type", "s"),
    *(
        (b'{"x":[1.0,"2"],"s":%s,"n":1}' % text.encode(), 1, text, "wrong_type", "s")
        for text in (
            *(
                "12345678.9",
                "12345678901234567890.123",
                "1e999",
                '{"code":31.10}',
                "-0",
                "1E2",
            ),
            *(
                "9" * 1_001,
                "0." + "1" * 2_000,
                r'["n1","s",{"\"n":-1.50e+3,"":null},true]',
            ),
        )
    ),
    (b'{"s":"1.50","x":%s,"n":1}' % (b"9" * 1_001), 1, "1.50", None, None),
    (
        b'{"s":"%s","n":%s}' % (b"7" * 1_001, b"9" * 1_001),
        None,
        "7" * 1_001,
        "wrong_type",
        "n",
    ),
    (b'{"s":-0,"deposit":"yes"}', None, "-0", "wrong_type", "s"),
    (b'{"s":"Note\\n1.50","deposit":"no"}', None, "Note\n1.50", None, None),
    (b'{"n":1,"deposit":"yes "}', 1, None, "bad_outcome", "deposit"),
    *(
        (value, None, None, "unreadable", None)
        for value in (
            None,
            b"",
            b"null",
            b"7",
            b"ping",
            b'[{"n":1}]',
            b'{"n":1,"s":',
            b'{"n":1',
        )
    ),
]

WIDE_VALUES = {
    "`a.b c` string": st.text(),
    "big bigint": st.integers(-(2**63), 2**63 - 1),
    "exact decimal(38,0)": st.integers(1 - 10**38, 10**38 - 1).map(Decimal),
    "real double": st.floats(allow_nan=False),
    "flag boolean": st.booleans(),
    "day date": st.dates(date(1, 1, 1)),
    "instant timestamp_ltz": st.datetimes(datetime(1, 1, 2), timezones=st.just(UTC)),
    "wall_clock timestamp_ntz": st.datetimes(),
}

JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def mutants() -> dict[str, dict | None]:
    """Map each fuzzed message to the JSON object Python parses from it, or None if there is none."""
    rng, parsed_by_text = random.Random(11), {}
    seeds = [
        '{"n":10,"s":"a\\"b","deposit":"yes"}',
        '{"x":[1,{"y":null}],"s":true,"n":-2.5}',
    ]
    for _ in range(20_000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            inserted = rng.choice(["", *'{}[]",:\\ 0-+.e\n'])
            text = text[:pos] + inserted + text[pos + rng.randrange(3) :]
        try:
            value, end = json.JSONDecoder().raw_decode(text.lstrip())
        except ValueError:
            value = None
        # Skip complete objects with trailing text, which a parser may accept or reject.
        if not isinstance(value, dict):
            parsed_by_text[text] = None
        elif end == len(text.strip()):
            parsed_by_text[text] = value
    return parsed_by_text


def reference_parse_result(parsed: dict | None) -> tuple:
    if parsed is None:
        return None, "unreadable", None
    n = parsed.get("n") if type(parsed.get("n")) is int else None
    for name, expected_type in {"n": int, "s": str, "deposit": str}.items():
        if type(parsed.get(name)) not in (expected_type, type(None)):
            return n, "wrong_type", name
    if parsed.get("deposit") not in ("yes", "no", None):
        return n, "bad_outcome", "deposit"
    return n, None, None


def make_messages_df(spark):
    return spark.createDataFrame([case[:1] for case in CASES], "value binary")


def test_decode_returns_one_record_per_message(spark):
    records_df = decode(
        make_messages_df(spark), StructType.fromDDL(SCHEMA), keep=["value"]
    )
    assert_rows_equal(records_df.drop("deposit"), [case[:3] for case in CASES])


def test_validation_reports_first_error_and_preserves_payload(spark):
    validated_df = screen(
        make_messages_df(spark), StructType.fromDDL(SCHEMA), SUBSCRIBED
    )
    assert_rows_equal(
        validated_df.select("value", "record.n", "record.s", "reason", "field"), CASES
    )


def test_validation_matches_reference_parser_on_fuzzed_messages(spark, mutants):
    messages_df = spark.createDataFrame(pa.table({"value": list(mutants)}))
    validated_df = screen(messages_df, StructType.fromDDL(SCHEMA), SUBSCRIBED)
    expected = [
        (text, *reference_parse_result(parsed)) for text, parsed in mutants.items()
    ]
    assert_rows_equal(
        validated_df.select("value", "record.n", "reason", "field"), expected
    )


def test_schema_drift_ignores_unparseable_messages(spark, mutants):
    arrow_table = pa.table({"msg_offset": range(len(mutants)), "value": list(mutants)})
    messages_df = spark.createDataFrame(arrow_table).selectExpr(
        "*", "0 msg_partition", "0 append_ts"
    )
    expected = Counter(
        (name, JSON_TYPES[type(value)])
        for parsed in filter(None, mutants.values())
        for name, value in parsed.items()
    )
    drift_df = detect_schema_drift(messages_df, StructType.fromDDL(SCHEMA))
    assert_rows_equal(
        drift_df.select(drift_df.columns[:3]),
        [(*key, n) for key, n in expected.items()],
    )


def test_schema_drift_reports_arbitrarily_large_numbers(spark):
    rows = [(0, 0, 0, '{"n":-%s,"s":%s.5}' % ("9" * 1_001, "9" * 5_000))]
    messages_df = spark.createDataFrame(
        rows, ["msg_partition", "msg_offset", "append_ts", "value"]
    )
    drift_df = detect_schema_drift(messages_df, StructType.fromDDL(SCHEMA))
    assert_rows_equal(
        drift_df.select("field", "json_type"), [("n", "integer"), ("s", "fraction")]
    )


def test_encode_produces_compact_json_with_minimal_escaping(spark):
    records_df = spark.createDataFrame(
        [(1, 'é/"\\\n\x1f\x7f', ""), (None, None, None)], SCHEMA
    )
    expected_json = '{"n":1,"s":"é/\\"\\\\\\n\\u001F\x7f","deposit":""}'
    assert_rows_equal(encode(records_df), [(None, expected_json), (None, "{}")])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*(st.none() | strategy for strategy in WIDE_VALUES.values())),
        min_size=20,
    )
)
def test_encode_decode_round_trip(spark, rows):
    schema = StructType.fromDDL(", ".join(WIDE_VALUES))
    arrow_table = pa.table(
        list(zip(*rows, strict=True)), schema=to_arrow_schema(schema)
    )
    encoded_df = encode(spark.createDataFrame(arrow_table, schema)).selectExpr(
        "binary(value) AS value"
    )
    assert_rows_equal(
        decode(encoded_df, schema), to_sorted_rows(arrow_table), tolerance=0
    )
