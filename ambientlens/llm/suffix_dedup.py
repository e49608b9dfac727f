"""Long passages that several documents share, found with a sparse suffix array.

A full suffix array has an entry for every word.  Here only suffixes at minimisers are
kept: the runs of a few words with the smallest hash within a window.  Any passage of
the least length holds a whole window, so all its copies keep the same suffixes.

Suffixes that start with a run of words found in one document only are dropped.  The
others are sorted by what follows, and again by what precedes, and neighbours of different
documents are compared and extended left and right.  Suffixes with equal surroundings count
as one, so a passage copied very often is compared once.  Surroundings reach as far as
the least length on both sides; overlapping matches are merged into whole passages.

The nearest neighbours tell how far any other document agrees on either side, but the one
that agrees best on both sides together may stand further off.  Where they leave that
open, all windows of the least length around the suffix are compared by their digests.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .hash_filter import keep_possible
from .words import as_bytes, hashed_words, shingles

_RUN = 8
_FILTER_BITS = 1 << 24


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = pick(out[:-step], out[step:])
        reach += step
    return out


def minimisers(runs: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the smallest of some ``window`` neighbours; of equal ones in a row, the first."""
    if len(runs) < window:
        return np.zeros(0, dtype=np.int64)
    least = _sliding(runs, window, np.minimum)
    edge = np.zeros(window - 1, dtype=runs.dtype)
    chosen = _sliding(np.concatenate([edge, least, edge]), window, np.maximum) == runs
    chosen[1:] &= runs[1:] != runs[:-1]
    return np.flatnonzero(chosen)


def _suffixes(column, least_words: int):
    """For every text: its words as 32-bit hashes (never 0), the kept places, and the hashes of the runs there."""
    for words, _, _ in hashed_words(as_bytes(column)):
        runs = shingles(words, _RUN) if len(words) >= least_words else words[:0]
        at = minimisers(runs, least_words - _RUN + 1)
        yield (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1), at, runs[at].view(np.int64)


def _shared_runs(docs: DataFrame, least_words: int) -> np.ndarray:
    """A fixed-size table of bits; those of runs that start suffixes of several documents are set."""

    def emit(batches):
        for batch in batches:
            docs_out, runs_out = [], []
            for doc, (_, _, runs) in zip(batch.column(0).to_pylist(), _suffixes(batch.column(1), least_words), strict=True):
                runs = np.unique(runs)
                docs_out.append(np.full(len(runs), doc, dtype=np.int64))
                runs_out.append(runs)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(runs_out)), pa.array(np.concatenate(docs_out))], ["run", "doc"])

    runs = docs.select("doc", "text").mapInArrow(emit, "run long, doc long")
    shared = runs.groupBy("run").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    place = F.col("run").bitwiseAND(F.lit(_FILTER_BITS - 1))
    rows = shared.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(run & 63 as int))").alias("bit"))
    table = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()  # at most _FILTER_BITS / 64 rows
    bits = np.zeros(_FILTER_BITS // 64, dtype=np.int64)
    bits[table["word"].to_numpy(dtype=np.int64)] = table["bits"].to_numpy(dtype=np.int64)
    return bits


def _shared_suffixes(docs: DataFrame, bits, least_words: int) -> DataFrame:
    """(doc, at, run, before, after): the kept suffixes whose run may be shared, with their surroundings."""

    def emit(batches):
        for batch in batches:
            for doc, (words, at, runs) in zip(batch.column(0).to_pylist(), _suffixes(batch.column(1), least_words), strict=True):
                known = (bits.value[(runs & (_FILTER_BITS - 1)) >> 6] >> (runs & 63)) & 1 == 1
                at, runs = at[known], runs[known]
                if len(at):
                    padded = np.pad(words, least_words)
                    reach = np.arange(least_words)
                    after = padded[at[:, None] + least_words + reach]
                    before = padded[at[:, None] + least_words - 1 - reach]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), doc, dtype=np.int64)), pa.array(at.astype(np.int32)), pa.array(runs)]
                        + [pa.array([row.tobytes() for row in side], pa.binary()) for side in (before, after)],
                        ["doc", "at", "run", "before", "after"],
                    )

    return docs.select("doc", "text").mapInArrow(emit, "doc long, at int, run long, before binary, after binary")


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two rows of surroundings share from their start; places beyond a text are 0."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), a.shape[1], np.argmin(same, axis=1))


def _compare_neighbours(least_words: int):
    """Over sorted surroundings: (key, run, left, right), the words shared with the nearest ones of other documents."""

    def matches(batches):
        held, reported = None, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                key, run, low, high = (batch.column(i).to_numpy() for i in range(4))
                sides = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, least_words) for i in (4, 5)]
                rows = [key, run, low, high, *sides]
                rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows, strict=True)]
            elif held is None:
                return
            else:
                rows = held
            key, run, low, high, before, after = rows
            if not len(key):
                continue
            new = np.ones(len(key), dtype=bool)
            new[1:] = (run[1:] != run[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]) | (low[1:] != high[1:])
            starts = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            ready = len(key) if batch is None else starts[-1]
            mine = np.arange(reported, ready)
            following = np.append(starts[1:], -1)[group[mine]]
            found = []
            for partner in (starts[group[mine]] - 1, following, np.where(low[mine] < high[mine], mine, -1)):
                ok = (partner >= 0) & (run[partner] == run[mine])
                i, j = mine[ok], partner[ok]
                found.append((key[i], run[i], _equal_words(before[i], before[j]), _equal_words(after[i], after[j])))
            types = (np.int64, np.int64, np.int32, np.int32)
            columns = [pa.array(np.concatenate(x).astype(t)) for x, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "run", "left", "right"])
            first = max(0, ready - 1)  # the last row before the unfinished group is still a neighbour
            held, reported = [x[first:].copy() for x in rows], ready - first

    return matches


def _matches_further_off(suffixes: DataFrame, near: DataFrame, least_words: int) -> DataFrame:
    """(key, left, right) for windows shared with another document, where the nearest ones do not settle it.

    A window is told by how many of its words precede the suffix.  Another document can only
    share those from ``low_left`` to ``high_left``.  If the nearest ones do not share all of them,
    the windows of every suffix with the same run of words are compared.
    """
    reach = near.select(
        "key", "run", "shared",
        (F.lit(least_words) - F.array_max(F.transform("shared", lambda m: m["right"]))).alias("low_left"),
        F.least(F.array_max(F.transform("shared", lambda m: m["left"])), F.lit(least_words - _RUN)).alias("high_left"),
    ).where("low_left <= high_left")

    def settled(left):
        return F.exists("shared", lambda m: (m["left"] >= left) & (m["right"] >= F.lit(least_words) - left))

    open_runs = reach.where(~F.forall(F.sequence("low_left", "high_left"), settled)).select("run").distinct().checkpoint()
    wanted = keep_possible(reach, "run", open_runs).join(open_runs, "run").select("key", "low_left", "high_left").checkpoint()
    around = (
        keep_possible(suffixes, "key", wanted)
        .join(wanted, "key")
        .groupBy("key", "run", "before", "after", "low_left", "high_left")
        .agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
    )
    before, after = F.expr("substring(before, 1, 4 * left)"), F.expr(f"substring(after, 1, 4 * ({least_words} - left))")
    windows = (
        around.withColumn("left", F.explode(F.sequence("low_left", "high_left")))
        .select("key", "left", "low", "high", F.unhex(F.sha2(F.concat(F.col("left").cast("string").cast("binary"), before, after), 256)).alias("window"))
        .checkpoint()
    )
    shared = windows.groupBy("window").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most")
    return windows.join(shared.select("window").checkpoint(), "window").select("key", "left", (F.lit(least_words) - F.col("left")).alias("right"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """(id, first_word, n_words) for each passage of at least ``least_words`` words that another document has too.

    Words are separated by blanks and compared with A-Z in lower case; ``first_word`` counts
    from 0.  Overlapping passages of a document are merged.  NULL, empty and short texts have
    none.  Rows equal in id and text count as one document, whose passages are given once.
    Rows with a NULL id take part.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    bits = docs.sparkSession.sparkContext.broadcast(_shared_runs(texts, least_words))
    suffixes = _shared_suffixes(texts, bits, least_words).withColumn("key", F.xxhash64("run", "before", "after")).checkpoint()
    around = suffixes.groupBy("key", "run", "before", "after").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
    around = around.select("key", "run", "low", "high", "before", "after").repartition("run")
    compare = _compare_neighbours(least_words)
    matches = None
    for order in (("after", "before"), ("before", "after")):
        found = around.sortWithinPartitions("run", *order, "low").mapInArrow(compare, "key long, run long, left int, right int")
        matches = found if matches is None else matches.union(found)
    near = matches.groupBy("key", "run").agg(F.collect_set(F.struct("left", "right")).alias("shared")).checkpoint()
    matches = near.select("key", F.inline("shared")).where(F.col("left") + F.col("right") >= least_words)
    matches = matches.union(_matches_further_off(suffixes, near, least_words))
    spans = (
        suffixes.select("doc", "at", "key")
        .join(matches.distinct(), "key")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end")))).alias("spans"))
    )
    merged = F.aggregate(
        "spans",
        F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, span: F.when(
            F.size(done).cast("boolean") & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.get(done, F.size(done) - 1)["start"].alias("start"), F.greatest(F.get(done, F.size(done) - 1)["end"], span["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    ids = texts.select("id", "doc").distinct()
    return (
        spans.select("doc", F.explode(merged).alias("span"))
        .join(ids, "doc")
        .select(F.col("id").alias(id_col), F.col("span.start").cast("long").alias("first_word"), (F.col("span.end") - F.col("span.start")).cast("long").alias("n_words"))
    )
