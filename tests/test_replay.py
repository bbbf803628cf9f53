"""Tests for repairing and replaying quarantined messages. The malformed messages are synthetic."""

import json
import re
import string

import pyarrow.parquet as pq
import pytest

from callyield import bank
from callyield.plans.ingestion import replay_quarantine
from callyield.plans.sql_parts import INT_FIELDS
from tests.comparison import assert_rows_equal

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_rejection_reason(message) -> str | None:
    if not isinstance(message, dict):
        return "unreadable"
    for name in bank.RECORD_SCHEMA.names:
        value = message.get(name)
        is_int = type(value) is int and -(2**31) <= value < 2**31
        if value is not None and not (
            is_int if name in INT_FIELDS else isinstance(value, str)
        ):
            return "wrong_type"
    return None if message.get("deposit") in ("yes", "no", None) else "bad_outcome"


def repair_message(message):
    if isinstance(message, list) and len(message) == 1:
        [message] = message
    if not isinstance(message, dict):
        return None
    result = dict(message)
    for name, value in message.items():
        if (
            name in INT_FIELDS
            and isinstance(value, str)
            and re.fullmatch("[+-]?[0-9]+", value)
        ):
            result[name] = int(value)
        elif name in bank.FLAG_FIELDS and isinstance(value, bool):
            result[name] = "yes" if value else "no"
        elif name == "deposit" and isinstance(value, str):
            result[name] = value.strip(" ").translate(_LOWER)
    return result


def test_quarantine_replay_matches_python_reference(spark, data_dir):
    expected = set()
    for row in pq.read_table(f"{data_dir}/topic_messages.parquet").to_pylist():
        try:
            message = json.loads((row["msg_value"] or b"").decode(errors="replace"))
        except ValueError:
            message = None
        if old_reason := get_rejection_reason(message):
            record = (
                {}
                if (new_reason := get_rejection_reason(repair_message(message)))
                else repair_message(message)
            )
            fields = map(record.get, bank.RECORD_SCHEMA.names)
            expected.add(
                (
                    row["msg_partition"],
                    row["msg_offset"],
                    old_reason,
                    new_reason,
                    *fields,
                )
            )
    assert {row[3] for row in expected} >= {None, "unreadable", "wrong_type"}
    assert_rows_equal(replay_quarantine(spark, data_dir), expected)
