"""DataFrame reshaping helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.functions.literals import literal_dataframe
from callyield.functions.names import quoted


def union_to_schema(dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Cast DataFrames to ``schema`` and union them by name, filling missing columns with null."""
    fields = StructType.fromDDL(schema).fields

    def align_to_schema(df: DataFrame) -> DataFrame:
        existing_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({quoted(field.name) if field.name in existing_cols else 'NULL'}"
                f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in fields
            )
        )

    return reduce(DataFrame.union, map(align_to_schema, dfs))


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into ``(field, label)`` rows so that one scan can aggregate them all."""
    return df.unpivot(list(keep), list(fields), "field", "label")


def fill_missing_fields(
    report_df: DataFrame, fields: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Ensure one row per ``field``, even for empty input. Nulls in ``zero`` columns become 0."""
    fields_df = literal_dataframe(
        report_df.sparkSession, [[field] for field in fields], "field string"
    )
    return fields_df.join(F.broadcast(report_df), "field", "left").fillna(0, list(zero))


def all_null(fields: Sequence[str]) -> Column:
    """Return a predicate that is true when all of ``fields`` are null."""
    return F.expr(" AND ".join(f"{quoted(field)} IS NULL" for field in fields))
