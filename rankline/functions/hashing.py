"""Seeded hashing: every random choice in the library comes from these values.

``rand()`` and ``randomSplit`` depend on how rows are partitioned. A hash of a
seed, a purpose string and the row's own keys does not, so samples, splits
and shuffles are repeatable on any cluster layout. The value is the first 15
hex digits of the MD5 of the ``|``-joined parts, a non-negative 60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def _part(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def seeded_hash(seed, purpose: str, *keys) -> Column:
    """Non-negative 60-bit hash of ``seed | purpose | keys...`` as a bigint.

    Keys must be non-null integers or strings (columns or literals).
    """
    joined = F.concat_ws("|", _part(seed), F.lit(purpose), *[_part(k) for k in keys])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")


def seeded_hash_sql(seed_sql: str, purpose: str, *key_sql: str) -> str:
    """The same hash as a DuckDB SQL expression, for test oracles."""
    parts = ", ".join([seed_sql, f"'{purpose}'", *key_sql])
    return f"('0x' || substr(md5(concat_ws('|', {parts})), 1, 15))::BIGINT"


def uniform_below(hash_col: Column, n) -> Column:
    """Map a seeded hash to an integer uniform on ``0 .. n - 1``."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(hash_col, n_col.cast("bigint"))


def unit_interval(hash_col: Column) -> Column:
    """Map a seeded hash to a double uniform on ``[0, 1)``."""
    return hash_col.cast("double") / F.lit(float(2**HASH_BITS))


def hex_value(col: Column) -> Column:
    """A hexadecimal string read as a non-negative integer (bigint); NULL if it is not hex."""
    return F.when(col.rlike("^[0-9a-fA-F]{1,15}$"), F.conv(col, 16, 10).cast("bigint"))
