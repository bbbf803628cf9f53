"""Encode, decode and validate JSON messages in both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callyield.functions.json_members import (
    MAX_DIGITS,
    STRING_TAG,
    accepted_json_types,
    is_json_object,
    parse_raw_members,
    truncate_long_numbers,
    tag_strings,
    raw_member_text,
)
from callyield.functions.literals import collection_literal
from callyield.functions.names import quoted
from callyield.operators.metrics import Outcome

# Spark's default formats would truncate timestamps to milliseconds.
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_CORRUPT_RECORD_COLUMN = "_flawed_text"


def encode(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode each row as a message with a null ``key`` and a compact JSON ``value``.

    Null fields are omitted. Columns in ``keep`` are passed through and excluded from the payload.
    """
    fields = [quoted(name) for name in records.columns if name not in keep]
    value = F.to_json(F.struct(*fields), {**TIME_FORMATS, "ignoreNullFields": "true"})
    return records.select(
        *keep, F.expr("CAST(NULL AS string) AS key"), value.alias("value")
    )


def decode(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each message's string or binary ``value`` into a record.

    A value that is not a single JSON object yields an all-null record. A type mismatch nulls
    only the affected field, except that string fields accept any value as its JSON text,
    preserving the original number formatting.
    """
    return (
        _with_parsed_record(messages, schema, keep)
        .select(*keep, "_record.*")
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def message_text() -> Column:
    """Return the ``value`` column as a string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.expr("make_valid_utf8(CAST(value AS string))")


def type_status(field: Column, json_type: Column, schema: StructType) -> Column:
    """Classify a member against the schema as ``expected``, ``wrong_type`` or ``unknown_field``."""
    types_by_field = {
        entry.name: accepted_json_types(entry.dataType) for entry in schema
    }
    accepted_types = F.try_element_at(
        collection_literal(types_by_field, "map<string,array<string>>"), field
    )
    return (
        F.when(F.array_contains(accepted_types, json_type), "expected")
        .when(accepted_types.isNull(), "unknown_field")
        .otherwise("wrong_type")
    )


def screen(messages: DataFrame, schema: StructType, outcome: Outcome) -> DataFrame:
    """Validate messages, adding the parsed ``record``, rejection ``reason`` and invalid ``field``.

    The reason is the first failed check: ``unreadable``, ``wrong_type`` (reporting the first
    such field in schema order) or ``bad_outcome``. Missing and unknown fields are accepted.
    Only messages with a possible type mismatch are parsed a second time.
    """
    raw_schema = StructType(
        [StructField(STRING_TAG + name, StringType()) for name in schema.names]
    )
    tagged = tag_strings(truncate_long_numbers(message_text()))
    text_to_reparse = F.when(_has_suspect_types(schema), tagged)

    def build_mismatch_sql(field: StructField) -> str:
        raw_value = f"_written.{quoted(STRING_TAG + field.name)}"
        if isinstance(field.dataType, StringType):
            return f"NOT startswith({raw_value}, '{STRING_TAG}')"
        return f"{raw_value} IS NOT NULL AND _record.{quoted(field.name)} IS NULL"

    checks = " ".join(
        f"WHEN {build_mismatch_sql(field)} THEN {i}" for i, field in enumerate(schema)
    )
    mismatch_index = F.expr(f"CASE WHEN _written IS NULL THEN NULL {checks} END")
    rejection_reason = (
        F.when(F.isnull("_record"), "unreadable")
        .when(F.isnotnull("field"), "wrong_type")
        .when(outcome.is_invalid, "bad_outcome")
    )
    return (
        _with_parsed_record(messages, schema, messages.columns)
        .withColumn("_written", _parse_json_once(text_to_reparse, raw_schema))
        .withColumn(
            "field",
            F.get(collection_literal(schema.names, "array<string>"), mismatch_index),
        )
        .withColumn(outcome.column, F.col("_record")[outcome.column])
        .withColumn("reason", rejection_reason)
        .select(
            *messages.columns,
            F.col("_record").dropFields(_CORRUPT_RECORD_COLUMN).alias("record"),
            "reason",
            F.when(F.col("reason") == "wrong_type", F.col("field"))
            .when(F.col("reason") == "bad_outcome", outcome.column)
            .alias("field"),
        )
    )


def _has_suspect_types(schema: StructType) -> Column:
    """Check whether a field failed to parse or a string field may hold a non-string JSON value."""
    string_cols = [
        f"_record.{quoted(f.name)}"
        for f in schema
        if isinstance(f.dataType, StringType)
    ]
    conditions = [
        f"{col} IN ('true', 'false') OR contains('-0123456789[{{\"', left({col}, 1))"
        for col in string_cols
    ]
    return F.expr(
        " OR ".join([f"_record.{_CORRUPT_RECORD_COLUMN} IS NOT NULL", *conditions])
    )


def _with_parsed_record(
    messages: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Select ``keep`` and ``_record``, which is null unless the value is a single JSON object."""
    # The parser returns partial results for some malformed objects, so recheck corrupt records.
    corrupt_text = F.col(f"_record.{_CORRUPT_RECORD_COLUMN}")
    record = F.when(
        corrupt_text.isNull() | is_json_object(corrupt_text),
        _reparse_numeric_text(schema),
    )
    return (
        messages.select(*keep, message_text().alias("_text"))
        .withColumn(
            "_record", _parse_json_once(truncate_long_numbers(F.col("_text")), schema)
        )
        .select(*keep, record.alias("_record"))
    )


def _reparse_numeric_text(schema: StructType) -> Column:
    """Return ``_record``, reparsed if a string field may hold a number that Spark reformatted."""
    record = F.col("_record")
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    reformatted_pattern = rf'\A(?:[\[{{"]|0\z|-?[0-9]++\.|-?[0-9]{{{MAX_DIGITS}}})'
    conditions = (
        f"contains('-0123456789[{{\"', left({col}, 1)) AND {col} RLIKE r'{reformatted_pattern}'"
        for col in (f"_record.{quoted(name)}" for name in string_fields)
    )

    def restore_strings(raw_members: Column) -> Column:
        restored = {
            name: F.coalesce(raw_members[STRING_TAG + name], record[name])
            for name in string_fields
        }
        names = [*schema.names, _CORRUPT_RECORD_COLUMN]
        return F.struct(
            *(restored.get(name, record[name]).alias(name) for name in names)
        )

    members = parse_raw_members(F.col("_text"))
    members = F.transform_values(members, lambda _, member: raw_member_text(member))
    reparsed = F.transform(F.array(members), restore_strings)[0]
    return F.when(F.expr(" OR ".join(conditions) or "false"), reparsed).otherwise(
        record
    )


def _parse_json_once(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, capturing its raw text in the corrupt record field on error.

    The result is a single-row generator, so downstream filters cannot re-evaluate the parse.
    """
    parsed = F.from_json(
        text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, "timeZone": "UTC"},
    )
    return F.explode(F.array(parsed))
