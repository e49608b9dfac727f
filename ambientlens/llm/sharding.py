"""Assignment of records to weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, stretched by the shard's weight, and
the highest takes the record.  The draw depends on the key and the shard alone, so a new
shard takes only the records it wins, and a removed one gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Records numbered together; a shard has as many groups as it needs.
_ROWS_PER_GROUP = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes ``key``; NULL is a key like any other."""

    def draw(shard: int, weight: float) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.lit(float(weight)) / F.ln(share)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(draw(i, w) for i, w in enumerate(weights))))["shard"]


def with_slots(rows: DataFrame, shard_col: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``slot``: their gapless number from 0 in the shard.

    A shard is numbered in groups of keys, each counted first and sorted by ``order`` on
    its own, so no task has to hold or sort a whole shard.
    """
    groups = max(1, rows.count() // _ROWS_PER_GROUP)
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = grouped.groupBy(shard_col, "_group").agg(F.count("*").alias("_size"))
    before = F.expr(f"sum(_size) over (partition by `{shard_col}` order by _group) - _size")
    offsets = sizes.select(F.col(shard_col).alias("_shard"), F.col("_group").alias("_at"), before.alias("_before"))
    within = F.expr(f"row_number() over (partition by `{shard_col}`, _group order by {', '.join(f'`{c}`' for c in order)})")
    numbered = grouped.withColumn("_row", within)
    return (
        numbered.join(offsets, (numbered[shard_col] == offsets["_shard"]) & (numbered["_group"] == offsets["_at"]))
        .withColumn("slot", F.col("_before") + F.col("_row") - 1)
        .drop("_group", "_shard", "_at", "_before", "_row")
    )


def write_shards(docs: DataFrame, key_col: str, weights: Sequence[float], path: str) -> None:
    """Write whole rows under ``path``, a folder ``shard=n`` for each shard; large shards get several files."""
    docs.withColumn("shard", rendezvous_shard(F.col(key_col), weights)).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
