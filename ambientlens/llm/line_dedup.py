"""Removal of passages of several lines that occur elsewhere in the collection.

First, texts are cut into chunks of lines whose boundaries depend on the lines themselves: a
rolling hash over the hashes of neighbouring lines ends a chunk, so equal passages are cut alike
wherever they stand.  Chunks that an earlier text or place has too are removed whole.

A chunk at the edge of a passage also holds other lines and is no repeat.  So in what is left
every two neighbouring lines, blank ones between them included, form a pair, and pairs that
stand earlier are removed as well.  Of a repeated passage of two or more lines nothing stays
but its first occurrence, whatever surrounds the copies.

All of it is built-in DataFrame functions.  Counting needs only a short hash of each chunk or
pair, combined before the shuffle.  Chunks whose hash repeats are then compared byte by byte,
the many pairs by their SHA-256 digests, so that hardly any text is shuffled for them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .hash_filter import keep_possible


#: Multipliers of the last line's hash and the one before it.
_ROLL = (1_000_003, 31)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once for a row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _has_words(line: Column) -> Column:
    return line.rlike(r"\S")


def line_pairs(text: Column) -> Column:
    """Each line that is not blank up to the next such line, as (at, end, text); lines count from 1."""

    def pairs(lines: Column) -> Column:
        numbered = F.transform(lines, lambda line, i: F.when(_has_words(line), i + 1))
        return let(F.array_compact(numbered), lambda places: F.transform(F.slice(places, 2, F.size(places)), lambda end, i: pair(lines, places[i], end)))

    def pair(lines: Column, at: Column, end: Column) -> Column:
        return F.struct(at.alias("at"), end.alias("end"), F.array_join(F.slice(lines, at, end - at + 1), "\n").alias("text"))

    return let(_lines(text), pairs)


def line_chunks(text: Column, lines_per_chunk: int) -> Column:
    """The text's chunks in order, as (at, end, text); lines count from 1 and ``end`` is the last one."""

    def rolled(hashes: Column, end: Column) -> Column:
        return sum(F.coalesce(F.get(hashes, end - 1 - i), F.lit(0)) * m for i, m in enumerate(_ROLL))

    def chunks(lines: Column) -> Column:
        hashes = F.transform(lines, lambda line: F.pmod(F.xxhash64(line), F.lit(1 << 30)))
        last = F.size(lines)
        ends = let(hashes, lambda h: F.filter(F.sequence(F.lit(1), last), lambda end: (end == last) | (F.pmod(rolled(h, end), F.lit(lines_per_chunk)) == 0)))
        return let(ends, lambda e: F.transform(e, lambda end, i: chunk(lines, F.coalesce(F.get(e, i - 1), F.lit(0)) + 1, end)))

    def chunk(lines: Column, at: Column, end: Column) -> Column:
        return F.struct(at.alias("at"), end.alias("end"), F.array_join(F.slice(lines, at, end - at + 1), "\n").alias("text"))

    return let(_lines(text), chunks)


def _spans(docs: DataFrame, id_col: str, text_col: str, spans: Column) -> DataFrame:
    """(_id, _digest, at, end, _hash, _text) for every span of lines."""
    found = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_digest"), F.explode(spans).alias("_span"))
    return found.select("_id", "_digest", "_span.at", "_span.end", F.xxhash64("_span.text").alias("_hash"), F.col("_span.text").alias("_text"))


def _with_repeated_hash(spans: DataFrame, text: Column) -> DataFrame:
    """The spans whose hash occurs more than once, with ``text`` of their text."""
    repeated = spans.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash").checkpoint()
    # An inner join: the optimizer would move a semi join below the filter.
    return keep_possible(spans, "_hash", repeated).withColumn("_text", text).join(repeated, "_hash").drop("_hash")


def _later(spans: DataFrame) -> DataFrame:
    """Spans whose text an earlier one has, with that one as ``_first``, and whether both are in one text (``_same``)."""
    first = spans.groupBy("_text").agg(F.min(F.struct("_id", "_digest", "at", "end")).alias("_first"), F.count("*").alias("_n"))
    found = spans.join(first.where("_n > 1").drop("_n").checkpoint(), "_text")
    found = found.withColumn("_same", F.struct("_id", "_digest").eqNullSafe(F.struct("_first._id", "_first._digest")))
    return found.where(~(F.col("_same") & (F.col("at") == F.col("_first.at"))))


def _without(text: Column, removed: Column) -> Column:
    """The lines of ``text`` whose numbers are not in ``removed``; none if only blank ones are left."""

    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(1), F.size(lines)), removed)
        return F.transform(places, lambda place: lines[place - 1])

    return let(let(_lines(text), left), lambda lines: F.when(F.exists(lines, _has_words), lines).otherwise(F.slice(lines, 1, 0)))


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lines_per_chunk: int = 3
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and how many lines that removed (``removed_lines``).

    A passage is two or more neighbouring lines that are not blank; chunks average ``lines_per_chunk``
    lines.  Of equal chunks or pairs the one with the smallest id (NULL first), then the earliest,
    stays; every line that is removed still stands somewhere.  Lines that repeat alone are never removed.  A text without
    repeats is returned unchanged, NULL and empty ones too; a text of which only blank lines
    would be left becomes empty.  Rows equal in id and text count as one document: each keeps or
    loses the same lines.  Other columns are kept, but for an earlier ``removed_lines``.
    """
    checkpoint_dir(docs.sparkSession)
    chunks = _spans(docs, id_col, text_col, line_chunks(F.col(text_col), lines_per_chunk))
    chunks = chunks.where(F.col("_text").rlike(r"^\s*\S[^\n]*\n\s*\S"))  # two lines that are not blank
    chunks = _later(_with_repeated_hash(chunks, F.col("_text")).checkpoint()).select("_id", "_digest", "at", "end").checkpoint()

    pairs = _with_repeated_hash(_spans(docs, id_col, text_col, line_pairs(F.col(text_col))), F.unhex(F.sha2("_text", 256)))
    gone = chunks.select("_id", "_digest", F.col("end").alias("_end"), F.explode(F.sequence("at", "end")).alias("at"))
    p, g = pairs.alias("p"), gone.alias("g")
    inside = F.expr("p._id <=> g._id and p._digest = g._digest and p.at = g.at and p.end <= g._end")
    pairs = _later(p.join(g, inside, "left_anti").checkpoint())
    # A pair that begins with the last line of its first occurrence, as in a line given three times, leaves that line.
    start = F.when(F.col("_same"), F.greatest("at", F.col("_first.end") + 1)).otherwise(F.col("at"))
    removed = (
        pairs.select("_id", "_digest", start.alias("at"), "end")
        .union(chunks)
        .groupBy(F.col("_id").alias("_removed_id"), F.col("_digest").alias("_removed_digest"))
        .agg(F.flatten(F.collect_set(F.sequence("at", "end"))).alias("_removed"))
    )
    found = F.col("_row")[id_col].eqNullSafe(F.col("_removed_id")) & (F.xxhash64(F.col("_row")[text_col]) == F.col("_removed_digest"))
    text = F.col("_row")[text_col]
    rows = docs.select(F.struct(*docs.columns).alias("_row")).join(removed, found, "left")
    rows = rows.withColumn("_kept", F.when(F.col("_removed").isNotNull(), _without(text, F.col("_removed"))))
    whole = F.col("_kept").isNull()
    columns = {c: F.col("_row")[c] for c in docs.columns}
    columns[text_col] = F.when(whole, text).otherwise(F.array_join("_kept", "\n"))
    columns["removed_lines"] = F.when(whole, 0).otherwise(F.size(_lines(text)) - F.size("_kept")).cast("long")
    return rows.select(*(column.alias(name) for name, column in columns.items()))
