"""Parse and inspect JSON messages without a schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

STRING_TAG = "s"
NUMBER_TAG = "n"
# Spark rejects numbers over 1000 characters, and a number has at most three digit sequences.
MAX_DIGITS = 300

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_LITERAL = f'"({_STRING_BODY})"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"{_STRING_BODY}")*+)({_NUMBER})'
_SHORT_DIGITS = f"[0-9]{{1,{MAX_DIGITS}}}+(?![0-9])"
_NEXT_LONG_DIGITS = (
    rf'\G((?:[^"0-9]++|"{_STRING_BODY}"|{_SHORT_DIGITS})*+[0-9]{{{MAX_DIGITS}}})[0-9]++'
)


def truncate_long_numbers(text: Column) -> Column:
    """Truncate oversized numbers in JSON text, so that Spark can still parse the document."""
    truncated = F.regexp_replace(text, _NEXT_LONG_DIGITS, "$1")
    return F.when(F.octet_length(text) > 3 * MAX_DIGITS, truncated).otherwise(text)


def is_json_object(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON object."""
    return F.from_json(text, "map<string,string>").isNotNull()


def tag_strings(text: Column) -> Column:
    """Prefix every string in the JSON text, including keys, with :data:`STRING_TAG`.

    Without the tag, ``"5"`` and ``5`` are indistinguishable once parsed into a string column.
    """
    return F.regexp_replace(text, _STRING_LITERAL, f'"{STRING_TAG}$1"')


def parse_tagged_members(text: Column) -> Column:
    """Parse an object's top-level members into a map of tagged text; null for non-objects."""
    options = {"allowSingleQuotes": "false"}
    return F.from_json(
        tag_strings(truncate_long_numbers(text)), "map<string,string>", options
    )


def parse_raw_members(text: Column) -> Column:
    """Like :func:`parse_tagged_members`, but keep numbers verbatim, prefixed by :data:`NUMBER_TAG`.

    Spark would otherwise parse them as doubles, which turns 31.10 into 31.1 and loses precision.
    """
    tagged = F.regexp_replace(tag_strings(text), _NEXT_NUMBER, f'$1"{NUMBER_TAG}$2"')
    return F.from_json(tagged, "map<string,string>", {"allowSingleQuotes": "false"})


def raw_member_text(member: Column) -> Column:
    """Return the compact JSON text of a :func:`parse_raw_members` value, or null for a string."""
    untagged = F.regexp_replace(
        member, f'"{NUMBER_TAG}([^"]*+)"|("){STRING_TAG}({_STRING_BODY}")', "$1$2$3"
    )
    number = F.when(member.startswith(NUMBER_TAG), strip_tag(member))
    return number.when(~member.startswith(STRING_TAG), untagged)


def raw_member_json(member: Column) -> Column:
    """Like :func:`raw_member_text`, but return strings as quoted JSON literals."""
    json_array = F.to_json(F.array(strip_tag(member)))
    json_string = F.when(
        member.startswith(STRING_TAG), F.btrim(json_array, F.lit("[]"))
    )
    return json_string.otherwise(raw_member_text(member))


def strip_tag(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(len(STRING_TAG) + 1))


def json_type(tagged: Column) -> Column:
    """Return a tagged value's type: string, integer, fraction, boolean, null, array or object."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(STRING_TAG), "string")
        .when(tagged.rlike(r"^-?[0-9]+\z"), "integer")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("fraction")
    )


def accepted_json_types(data_type: DataType) -> list[str]:
    """Return the JSON types that a producer may use for a field of ``data_type``."""
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return ["null", "integer"]
        case FractionalType():
            return ["null", "integer", "fraction"]
        case BooleanType():
            return ["null", "boolean"]
        case ArrayType():
            return ["null", "array"]
        case StructType() | MapType():
            return ["null", "object"]
    return ["null", "string"]
