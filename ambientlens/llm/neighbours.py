"""The next row's text for every row of a large table, in the order of its ids."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_with_next(docs: DataFrame, id_col: str, text_col: str, function, schema) -> DataFrame:
    """Apply ``function(ids, texts, next_texts)``, which returns a record batch, to all rows in descending order of ids.

    The row after the last is the first, NULL ids come last, and rows with equal ids are in the
    order of a hash of their texts.  NULL texts count as empty.  The table is cut into ranges of
    ids; the first text of each is copied to the end of the range before it, so one
    shuffle is enough and a task holds a batch of rows at a time.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile(id_col, [i / parts for i in range(1, parts)], 0.1 / parts)
    # Without any id there is no cut, but there have to be two ranges.
    bucket = Bucketizer(splits=[-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf], inputCol="_at", outputCol="_range", handleInvalid="keep")
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    rows = bucket.transform(rows.withColumn("_at", F.col("_id").cast("double")))
    # Ranges are numbered downwards, as the rows are read; the one of NULL ids is the last.
    rows = rows.select(
        F.when(F.col("_id").isNull(), F.lit(1)).otherwise(-F.col("_range")).cast("int").alias("_range"),
        "_id", F.xxhash64("_text").alias("_digest"), "_text", F.lit(False).alias("_copy"),
    )
    lead = F.struct(F.col("_id"), -F.col("_digest").cast("decimal(20,0)"))
    heads = rows.groupBy("_range").agg(F.max(lead).alias("_lead")).select("_range", F.col("_lead._id").alias("_id"), (-F.col("_lead.col2")).cast("long").alias("_digest"))
    # One row a range from here on.
    heads = heads.withColumn("_before", F.expr("coalesce(lag(_range) over (order by _range), max(_range) over ())"))
    same = (rows["_range"] == heads["_range"]) & rows["_id"].eqNullSafe(heads["_id"]) & (rows["_digest"] == heads["_digest"])
    copies = rows.join(F.broadcast(heads), same).select(heads["_before"].alias("_range"), rows["_id"], rows["_digest"], "_text", F.lit(True).alias("_copy"))
    copies = copies.dropDuplicates(["_range"])

    def walk(batches):
        held = None
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(4)]
            ids, texts, following = [], [], []
            for at, key, text, copy in zip(*columns, strict=True):
                if held is not None and held[0] == at:
                    ids.append(held[1])
                    texts.append(held[2])
                    following.append(text)
                held = None if copy else (at, key, text)
            if ids:
                yield function(pa.array(ids, batch.column(1).type), texts, following)

    order = ["_range", "_copy", F.col("_id").desc_nulls_last(), "_digest"]
    ordered = rows.unionByName(copies).repartitionById(parts + 1, F.pmod("_range", F.lit(parts + 1))).sortWithinPartitions(*order)
    return ordered.select("_range", "_id", "_text", "_copy").mapInArrow(walk, schema)
