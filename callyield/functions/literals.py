"""Embed small Python values in a query plan as literals, without using Python workers."""

import json
from collections.abc import Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def collection_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build an array or map literal. Catalyst parses it once, during constant folding."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def isin_integers(expression: str, values: Collection[int]) -> Column:
    """Build an IN predicate for thousands of integers, avoiding ``isin``'s JVM call per value."""
    in_list = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"{expression} IN ({in_list})") if values else F.lit(False)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame of numeric and string literals, such as model coefficients."""
    struct = as_struct(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(collection_literal(row_dicts, ArrayType(struct)))
    )
    return df if row_dicts else df.limit(0)
