"""Hash functions for wide or composite keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from callyield.functions.literals import isin_integers
from callyield.functions.names import quoted


def hash_fields(fields: Sequence[str]) -> Column:
    """Return a 64-bit hash for partitioning. Hashes can collide, so never use it for key equality."""
    return F.expr(_hash_sql(fields))


def hash_isin(fields: Sequence[str], hashes: Collection[int]) -> Column:
    """Check whether the :func:`hash_fields` value of the fields is in ``hashes``."""
    return isin_integers(_hash_sql(fields), hashes)


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest, which can be compared in place of the content."""
    return F.unhex(F.sha2(content, 256))


def _hash_sql(fields: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, fields))})"
