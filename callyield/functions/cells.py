"""Type inference and strict casting for CSV cells.

Spark's casts accept padding, fractions and non-ASCII digits. A cell must match its type's
pattern first, so that malformed values become null instead of being silently coerced.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

INTEGER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?\z"
BOOLEAN = r"^(?i:true|false)\z"
DATE = r"^\d{4}-\d\d-\d\d\z"
ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
TIMESTAMP = rf"^\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?{ZONE}?)?\z"

MAX_DECIMAL_DIGITS = 38

# Candidate types for inference, narrowest first. Each maps to one bit in a type mask.
CANDIDATE_TYPES = ("int", "bigint", "decimal", "double", "boolean", "date", "timestamp")


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast the cell to ``data_type``, returning null if it is not valid for that type."""
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, IntegralType):
        # This cast is lenient only about padding, so checking both ends can replace the regex.
        return F.when(
            _starts_like_a_number(cell) & _ends_in_digit(cell), cell.try_cast(data_type)
        )
    text = _normalize_timestamp(cell) if isinstance(data_type, TimestampType) else cell
    return F.when(cell.rlike(_pattern(data_type)), text.try_cast(data_type))


def compatible_type_mask(cell: Column) -> Column:
    """Return a non-null cell's compatible :data:`CANDIDATE_TYPES` as a bitmask to combine by AND."""
    # Failed casts are slow, so compare long numbers against the type bounds instead.
    decimal_value = cell.try_cast(DecimalType(MAX_DECIMAL_DIGITS))
    integer_mask = (
        F.when(
            F.octet_length(cell) <= 9, _type_mask("int", "bigint", "decimal", "double")
        )
        .when(digit_count(cell) > MAX_DECIMAL_DIGITS, _type_mask("double"))
        .when(
            ~decimal_value.between(-(2**63), 2**63 - 1), _type_mask("decimal", "double")
        )
        .when(
            ~decimal_value.between(-(2**31), 2**31 - 1),
            _type_mask("bigint", "decimal", "double"),
        )
        .otherwise(_type_mask("int", "bigint", "decimal", "double"))
    )
    number_or_date_mask = (
        F.when(cell.rlike(INTEGER), integer_mask)
        .when(cell.rlike(NUMBER), _type_mask("double"))
        .when(
            try_cast_cell(cell, DateType()).isNotNull(), _type_mask("date", "timestamp")
        )
        .when(try_cast_cell(cell, TimestampType()).isNotNull(), _type_mask("timestamp"))
        .otherwise(0)
    )
    is_boolean = F.octet_length(cell).isin(len("true"), len("false")) & cell.rlike(
        BOOLEAN
    )
    return (
        F.when(_starts_like_a_number(cell), number_or_date_mask)
        .when(is_boolean, _type_mask("boolean"))
        .otherwise(0)
    )


def digit_count(cell: Column) -> Column:
    """Count digits, ignoring sign and leading zeros; null if too short to overflow a bigint."""
    return F.when(
        F.octet_length(cell) > 18, F.length(F.regexp_replace(cell, "^[+-]?0*", ""))
    )


def narrowest_type(mask: int, precision: int) -> DataType:
    """Return the narrowest type in a :func:`compatible_type_mask`, or string if no bit is set."""
    name = next((name for name in CANDIDATE_TYPES if mask & _type_mask(name)), "string")
    return DecimalType(precision, 0) if name == "decimal" else DataType.fromDDL(name)


def _starts_like_a_number(cell: Column) -> Column:
    """Check for a numeric prefix: signs, "." and digits sort in ["+", ":"), and spaces below it."""
    return (cell >= "+") & (cell < ":")


def _ends_in_digit(cell: Column) -> Column:
    last_char = F.substring(cell, -1, 1)
    return (last_char >= "0") & (last_char <= "9")


def _type_mask(*type_names: str) -> int:
    return sum(1 << CANDIDATE_TYPES.index(name) for name in type_names)


def _pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return INTEGER
        case FractionalType():
            return NUMBER
        case BooleanType():
            return BOOLEAN
        case DateType():
            return DATE
        case TimestampType() | TimestampNTZType():
            return TIMESTAMP
    raise TypeError(f"a CSV cell cannot hold {data_type.simpleString()}")


def _normalize_timestamp(cell: Column) -> Column:
    """Fill in missing ISO 8601 parts, so that parsing is independent of the session time zone."""
    with_time = F.when(F.length(cell) == 10, F.concat(cell, F.lit("T00:00"))).otherwise(
        cell
    )
    zone_suffix = F.when(cell.rlike(rf"[T ].*{ZONE}\z"), "").otherwise("Z")
    return F.concat(F.regexp_replace(with_time, r"^(.{16})(?!:)", "$1:00"), zone_suffix)
