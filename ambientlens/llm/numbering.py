"""Places of rows within their groups, counted without sorting a group in one task.

Rows are sorted over the whole cluster by group and order, so a large group spreads over
many partitions.  Each partition then needs only how many rows of the group lie before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_place``, their number from 0 within ``group`` by ``order``, and ``_places``, the group's size.

    ``group`` must not be NULL; NULLs in ``order`` come first.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    # The number has the partition in its upper bits and the row's place there in the lower 33.
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33)).checkpoint()
    parts = ordered.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    parts = parts.select(
        group, "_part",
        (F.expr(f"sum(_n) over (partition by `{group}` order by _part)") - F.col("_n") - F.col("_first")).alias("_shift"),
        F.expr(f"sum(_n) over (partition by `{group}`)").alias("_places"),
    )
    placed = ordered.join(parts, [group, "_part"])
    return placed.withColumn("_place", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")
