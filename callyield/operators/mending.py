"""Repair unambiguous formatting errors in rejected messages so they can be revalidated."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from callyield.functions.json_members import (
    STRING_TAG,
    parse_raw_members,
    strip_tag,
    raw_member_json,
)
from callyield.operators.messages import message_text
from callyield.operators.metrics import Outcome
from callyield.operators.spellings import normalise_text

_SINGLETON_ARRAY_PATTERN = r"(?s)\A\s*\[\s*(\{.*\})\s*\]\s*\z"


def repair_messages(
    messages: DataFrame,
    schema: StructType,
    flag_fields: Collection[str],
    outcome: Outcome,
) -> DataFrame:
    """Replace each message's ``value`` with repaired JSON text, or null if it is unrepairable.

    Unwraps single-object arrays, unquotes integers in integral fields, maps true/false to yes/no
    in ``flag_fields``, and trims and lowercases (A-Z only) the outcome. Other values are
    unchanged, and fields not in the schema are dropped.
    """
    text = message_text()
    unwrapped = F.when(
        F.json_array_length(text) == 1,
        F.regexp_extract(text, _SINGLETON_ARRAY_PATTERN, 1),
    )
    parsed = F.explode(F.array(parse_raw_members(unwrapped.otherwise(text))))

    def repair_member(field: StructField) -> Column:
        raw_value = F.try_element_at("_members", F.lit(STRING_TAG + field.name))
        untagged = strip_tag(raw_value)
        repairs = []
        if isinstance(field.dataType, IntegralType):
            number = F.regexp_replace(untagged, r"\A(?:\+|(-))?0*(?=[0-9])", "$1")
            repairs.append(
                F.when(raw_value.rlike(rf"\A{STRING_TAG}[+-]?[0-9]+\z"), number)
            )
        if field.name in flag_fields:
            repairs.append(
                F.when(raw_value == "true", '"yes"').when(raw_value == "false", '"no"')
            )
        if field.name == outcome.column:
            normalised = raw_member_json(
                F.concat(F.lit(STRING_TAG), normalise_text(untagged))
            )
            repairs.append(F.when(raw_value.startswith(STRING_TAG), normalised))
        json_key = raw_member_json(F.lit(STRING_TAG + field.name))
        return F.concat(
            json_key, F.lit(":"), F.coalesce(*repairs, raw_member_json(raw_value))
        )

    repaired_json = F.concat(
        F.lit("{"), F.concat_ws(",", *map(repair_member, schema)), F.lit("}")
    )
    value = F.when(F.isnotnull("_members"), repaired_json)
    return (
        messages.withColumn("_members", parsed)
        .withColumn("value", value)
        .drop("_members")
    )
