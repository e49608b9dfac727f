"""A fixed-size filter that drops most rows a join would not match, before they are shuffled.

The keys' hashes set bits in a table of 2^24 bits (at most 262,144 rows of one
64-bit word, about 4 MB), which is safe to broadcast at any input size.  A key
that was added always passes; others pass by chance, more of them the fuller the
table is.  The join that follows decides, so the filter changes cost, never results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 18


def _word(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 6).bitwiseAND(F.lit(_WORDS - 1))


def _mask(key: str) -> Column:
    bit = F.xxhash64(key).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def keep_possible(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` may occur in the column ``key`` of ``keys``; NULL keys are dropped."""
    table = (
        keys.where(F.col(key).isNotNull())
        .select(_word(key).alias("_word"), _mask(key).alias("_mask"))
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_filter_bits"))
        .select(F.col("_word").alias("_filter_word"), "_filter_bits")
    )
    found = (_word(key) == F.col("_filter_word")) & (F.col("_filter_bits").bitwiseAND(_mask(key)) != 0)
    return rows.where(F.col(key).isNotNull()).join(F.broadcast(table), found).drop("_filter_word", "_filter_bits")
