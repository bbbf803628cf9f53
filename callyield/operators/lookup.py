"""Skew-aware joins against a lookup table."""

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from callyield.functions.hashing import hash_isin, hash_fields
from callyield.functions.names import quoted
from callyield.storage.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEYS = 1_000


class Lookup:
    """A materialized lookup table with one or a few rows per join key.

    If its estimated size fits in ``broadcast_bytes``, the whole table is broadcast. Otherwise
    only the top keys by ``weight_col`` are: their rows are joined without a shuffle, and the
    shuffle join for the remaining rows has no hot keys.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight_col: str,
        broadcast_bytes: int | None = None,
    ):
        self.keys = list(keys)
        self.table = materialize(table)
        byte_limit = broadcast_bytes or BROADCAST_BYTES
        row_bytes = estimate_row_bytes(self.table)
        null_checks = (F.bool_or(F.isnull(key)) for key in keys)
        total_bytes, max_row_bytes, *has_nulls = self.table.agg(
            F.sum(row_bytes), F.max(row_bytes), *null_checks
        ).collect()[0]
        self._keys_with_nulls = set(compress(keys, has_nulls))
        self.is_small = total_bytes is None or total_bytes <= byte_limit
        self._hot_hashes: list[int] = []
        if not self.is_small:
            hot_rows = self.table.orderBy(F.desc(weight_col)).limit(
                min(HOT_KEYS, byte_limit // max_row_bytes)
            )
            self._hot_hashes = [
                row[0] for row in hot_rows.select(hash_fields(keys)).collect()
            ]

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the table's non-key columns to ``rows`` with a null-safe inner or left join."""
        if self.is_small:
            return self._join(rows, F.broadcast(self.table), how)
        is_hot = hash_isin(self.keys, self._hot_hashes)
        hot_joined = self._join(
            rows.filter(is_hot), F.broadcast(self.table.filter(is_hot)), how
        )
        return hot_joined.unionByName(self._join(rows.filter(~is_hot), self.table, how))

    def _join(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        aliases = {key: f"_lookup_{key}" for key in self.keys}
        # Use plain equality where it is equivalent, so Spark can index integer keys directly.
        conditions = [
            (
                F.equal_null(key, alias)
                if key in self._keys_with_nulls
                else F.col(key) == F.col(alias)
            )
            for key, alias in aliases.items()
        ]
        return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
            *aliases.values()
        )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an upper bound on in-memory row size for numeric, string, binary and array columns.

    Arrays may contain numbers, or structs of numbers and short strings.
    """
    row_bytes = F.lit(16 * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(quoted(field.name)))
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            element_bytes = (
                16 * (len(element_type) + 1)
                if isinstance(element_type, StructType)
                else 9
            )
            row_bytes += 16 + element_bytes * F.zeroifnull(
                F.array_size(quoted(field.name))
            ).cast("bigint")
    return row_bytes
