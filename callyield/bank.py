"""Record schema, outcome and six output tables of the term-deposit campaign."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from callyield.functions.literals import collection_literal
from callyield.operators.metrics import Count, Outcome, Rate
from callyield.operators.shapes import all_null
from callyield.outputs import Outputs

# Call record schema, with the field names and order used in CSV files and messages.
RECORD_SCHEMA = StructType(
    [
        StructField("age", IntegerType()),
        StructField("job", StringType()),
        StructField("marital", StringType()),
        StructField("education", StringType()),
        StructField("default", StringType()),
        StructField("balance", IntegerType()),
        StructField("housing", StringType()),
        StructField("loan", StringType()),
        StructField("contact", StringType()),
        StructField("day", IntegerType()),
        StructField("month", StringType()),
        StructField("duration", IntegerType()),
        StructField("campaign", IntegerType()),
        StructField("pdays", IntegerType()),
        StructField("previous", IntegerType()),
        StructField("poutcome", StringType()),
        StructField("deposit", StringType()),
    ]
)

# Fields with yes/no values.
FLAG_FIELDS = ("default", "housing", "loan", "deposit")

# The stored history renames the fields whose wire names are SQL keywords.
STORED_NAMES = {"default": "in_default", "day": "call_day", "month": "call_month"}
WIRE_NAMES = {stored: wire for wire, stored in STORED_NAMES.items()}
STORED_RECORD_SCHEMA = StructType(
    [
        StructField(STORED_NAMES.get(field.name, field.name), field.dataType)
        for field in RECORD_SCHEMA
    ]
)

# Valid values of the month field, mapped to the maximum number of days in each month.
MONTH_LENGTHS = {
    "jan": 31,
    "feb": 29,
    "mar": 31,
    "apr": 30,
    "may": 31,
    "jun": 30,
    "jul": 31,
    "aug": 31,
    "sep": 30,
    "oct": 31,
    "nov": 30,
    "dec": 31,
}
MONTHS = tuple(MONTH_LENGTHS)

# Stored string fields that describe a customer or a call, and the subset used for segmentation.
TEXT_FIELDS = tuple(
    field.name
    for field in STORED_RECORD_SCHEMA
    if field.dataType == StringType() and field.name != "deposit"
)
SEGMENT_FIELDS = tuple(name for name in TEXT_FIELDS if name != "in_default")

# Inclusive validation bounds: the age range and the minimum value of each count.
AGE_RANGE = (18, 120)
MIN_COUNTS = {"duration": 0, "campaign": 1, "pdays": -1, "previous": 0}

# Lower bin edges used to discretize numeric model features.
BIN_EDGES = {
    "age": (25, 30, 40, 50, 60, 70),
    "balance": (0, 1, 250, 1000, 2500, 10000),
    "campaign": (2, 3, 4, 6, 10),
    "pdays": (0, 100, 200, 400),
    "previous": (1, 2, 4),
}

# Features for deciding whom to call. Duration is excluded because it is only known after the call.
PRE_CALL_FEATURES = (*TEXT_FIELDS, *BIN_EDGES)

SUBSCRIBED = Outcome("deposit", positive="yes", negative="no")

# The five metric logs. Dashboards depend on these table and column names.
BY_JOB = Count("deposit_by_job", ("job",), "nb_depots", only=SUBSCRIBED)
BY_MARITAL = Count("deposit_by_marital", ("marital",), "nb_depots", only=SUBSCRIBED)
BY_EDUCATION = Count(
    "deposit_by_education", ("education",), "nb_depots", only=SUBSCRIBED
)
BY_CONTACT = Rate("yes_rate_by_contact", ("contact",), SUBSCRIBED)
BY_HOUSING = Count("deposit_by_housing", ("housing", "deposit"), "nb")
METRICS = (BY_JOB, BY_MARITAL, BY_EDUCATION, BY_CONTACT, BY_HOUSING)


def outputs(schema: StructType = RECORD_SCHEMA) -> Outputs:
    """Return the raw table and five metric logs for a declared or inferred schema."""
    return Outputs("bank_data", schema, METRICS)


def record_subschema(*names: str) -> StructType:
    """Return a subset of the record schema, so that a job decodes only the fields it uses."""
    return StructType([RECORD_SCHEMA[name] for name in names])


def with_wire_names(stored_df: DataFrame) -> DataFrame:
    """Rename stored columns to the field names used in files and messages."""
    return stored_df.withColumnsRenamed(WIRE_NAMES)


def rule_violations() -> dict[str, Column]:
    """Return each rule's violation predicate for stored records. Only ``empty`` rejects nulls."""
    month_length = F.try_element_at(
        collection_literal(MONTH_LENGTHS, "map<string,int>"), F.col("call_month")
    )
    flags = (
        STORED_NAMES.get(flag, flag)
        for flag in FLAG_FIELDS
        if flag != SUBSCRIBED.column
    )
    invalid_flag_exprs = (f"{flag} NOT IN ('yes', 'no')" for flag in flags)
    return {
        "empty": all_null(STORED_RECORD_SCHEMA.names),
        "bad_outcome": SUBSCRIBED.is_invalid,
        "bad_flag": F.expr(" OR ".join(invalid_flag_exprs)),
        "bad_age": ~F.col("age").between(*AGE_RANGE),
        "bad_month": ~F.col("call_month").isin(*MONTHS),
        "bad_day": ~F.col("call_day").between(1, F.coalesce(month_length, F.lit(31))),
        "bad_count": F.expr(
            " OR ".join(f"{name} < {minimum}" for name, minimum in MIN_COUNTS.items())
        ),
    }


def nullify_out_of_range(df: DataFrame) -> DataFrame:
    """Replace out-of-range ages and counts with null."""
    range_checks = {
        name: F.col(name) >= minimum for name, minimum in MIN_COUNTS.items()
    }
    range_checks["age"] = F.col("age").between(*AGE_RANGE)
    return df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name, is_valid in range_checks.items()}
    )
