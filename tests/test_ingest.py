"""Tests that ingestion writes the same six tables, to files or a database, despite interruptions."""

import uuid
from collections import Counter

import pytest

from callyield import bank
from callyield.operators.messages import decode, encode

RECORD_FIELDS = bank.record_subschema(
    "job", "marital", "education", "contact", "housing", "deposit"
)
OUTPUTS = bank.outputs(RECORD_FIELDS)

FIRST_BATCH = [
    ("clerk", "single", "primary", "cellular", "yes", "yes"),
    ("nurse", "single", "primary", "telephone", "no", "no"),
]
SECOND_BATCH = [
    ("clerk", "married", "", "cellular", "yes", "yes"),
    ("nurse", "married", None, "cellular", "yes", "YES"),
    (None, None, "primary", "cellular", "yes", "yes"),
    ("clerk", "single", "primary", "cellular", "no", None),
    (None,) * 6,
]
BATCH_WITHOUT_POSITIVES = [("cook", "single", "primary", "unknown", "no", "no")]


def expected_logs(rows: list[tuple]) -> list[tuple]:
    counts = Counter()
    totals = Counter()
    yes_counts = Counter()
    for batch_id, job, marital, education, contact, housing, deposit in rows:
        counts["deposit_by_housing", batch_id, housing, deposit] += 1
        totals["yes_rate_by_contact", batch_id, contact, None] += 1
        if deposit == "yes":
            yes_counts["yes_rate_by_contact", batch_id, contact, None] += 1
            for field, value in {
                "job": job,
                "marital": marital,
                "education": education,
            }.items():
                counts[f"deposit_by_{field}", batch_id, value, None] += 1
    rates = [
        (*key, n, yes_counts[key], yes_counts[key] / n) for key, n in totals.items()
    ]
    return [*rates, *((*key, n, None, None) for key, n in counts.items())]


def test_rejects_schema_missing_fields_required_by_logs():
    with pytest.raises(ValueError, match="marital, education, contact, housing"):
        bank.outputs(bank.record_subschema("job", "deposit"))
