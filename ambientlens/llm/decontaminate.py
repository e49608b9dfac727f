"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is a set of windows, each of as many consecutive words as an exact
match must have.  A document contains a window only if it has each of the window's words,
so one necessary word is enough to look for: the rarest, counted over all documents.
Documents' words meet the windows on these alone.  The word's place must leave room
for the window on both sides, and the words around it must then equal the window.

All of it is built-in DataFrame functions.  Documents' words are dropped by a
fixed-size filter before anything is shuffled, and texts never are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .hash_filter import keep_possible

#: ASCII characters that no word holds: all but digits and letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _windows(items: DataFrame, item_id: str, item_text: str, size: int) -> DataFrame:
    """(item, window, parts): every run of ``size`` words of an item, or all words of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        items.select(F.col(item_id).alias("item"), words(F.col(item_text)).alias("w"))
        .where(F.size("w") > 0)
        .select("item", F.explode(F.transform(starts, lambda at: F.slice("w", at, size))).alias("parts"))
        .select("item", F.array_join("parts", " ").alias("window"), "parts")
    )


def _overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 13,
    contaminated_share: float = 0.05,
) -> DataFrame:
    """For every row of ``docs``: (id, digest of the text, n_words, n_hit, items, contaminated)."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), words(F.col(text_col)).alias("w"))
    windows = _windows(items, item_id, item_text, window_words).distinct().checkpoint()
    places = (
        windows.dropDuplicates(["window"])
        .select("window", F.size("parts").alias("size"), F.posexplode("parts").alias("offset", "word"))
    )
    counts = (
        keep_possible(texts.select(F.explode("w").alias("word")), "word", places.select("word").distinct())
        .groupBy("word")
        .agg(F.count("*").alias("seen"))
    )
    rarest = (
        places.join(counts, "word")  # a window with a word that no document has cannot occur
        .groupBy("window", "size")
        .agg(F.count("*").alias("found"), F.min(F.struct("seen", "word", "offset")).alias("rare"))
        .where("found = size")
        .select("window", "size", "rare.word", "rare.offset")
        .checkpoint()
    )
    reach = window_words - 1
    around = F.greatest(F.col("at") - reach, F.lit(0))
    near = keep_possible(texts.select("id", "digest", "w", F.posexplode("w").alias("at", "word")), "word", rarest).select(
        "id", "digest", "at", "word", around.alias("from"), F.slice("w", around + 1, 2 * reach + 1).alias("near")
    )
    start = F.col("at") - F.col("offset")
    hits = (
        near.join(rarest, "word")
        .where((start >= F.col("from")) & (start + F.col("size") <= F.col("from") + F.size("near")))
        .where(F.array_join(F.slice("near", start - F.col("from") + 1, F.col("size")), " ") == F.col("window"))
        .select("id", "digest", "window", start.cast("int").alias("start"), (start + F.col("size")).cast("int").alias("end"))
        .distinct()
        .checkpoint()
    )
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(x["end"] - F.greatest(x["start"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(x["end"], a["upto"]).alias("upto"),
        ),
        lambda a: a["n"].cast("long"),
    )
    hit_words = hits.groupBy("id", "digest").agg(covered.alias("n_hit"))
    hit_items = (
        hits.select("id", "digest", "window").distinct()
        .join(windows.select("item", "window"), "window")
        .groupBy("id", "digest")
        .agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    found = hit_words.join(
        hit_items.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "items"),
        F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")),
    ).select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "n_hit", "items")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        texts.select("id", "digest", F.size("w").cast("long").alias("n_words"))
        .join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
        .select(
            "id",
            "digest",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(contaminated_share).cast("decimal(9,6)"))).alias("contaminated"),
        )
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 13,
    contaminated_share: float = 0.05,
) -> DataFrame:
    """For every row of ``docs``: (id, n_words, n_hit, items, contaminated).

    ``n_hit`` counts the document's words inside a window of some item, ``items`` lists
    the items that have such windows, sorted as strings.  A document is contaminated when
    hits are at least ``contaminated_share`` of its words.  NULL and empty texts have no
    words, items without words no windows, and items with a NULL id count as hits but are not
    listed.  Repeated rows each give a row; other columns are ignored.
    """
    found = _overlap(docs, items, id_col, text_col, item_id, item_text, window_words, contaminated_share)
    return found.drop("digest").withColumnRenamed("id", id_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 13,
    contaminated_share: float = 0.05,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``benchmark_overlap`` does not call contaminated."""
    found = _overlap(docs, items, id_col, text_col, item_id, item_text, window_words, contaminated_share)
    bad = found.where("contaminated").select(F.col("id").alias("_bad"), F.col("digest").alias("_bad_digest")).distinct()
    same = docs[id_col].eqNullSafe(bad["_bad"]) & (F.xxhash64(docs[text_col]) == bad["_bad_digest"])
    return docs.join(bad, same, "left_anti")
