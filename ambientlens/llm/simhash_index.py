"""Near duplicates by SimHash, with a hierarchical index over fingerprints in Gray order.

A fingerprint has a bit set where most hashes of a text's word runs have it.  Fingerprints that
differ in at most k bits agree on one of k + 1 equal stretches, so each is filed once
under every stretch.  Those that share a stretch are sorted by Gray rank, in which
neighbours differ in few bits, and cut into leaves of bounded size.  A leaf keeps the bits
that all its fingerprints share, an upper node those that all its leaves share.  Two nodes whose
shared bits already differ in more than k places hold no linked pair, and neither does
anything below them; only leaves that are left are compared one by one.

However many fingerprints lie close together, comparing two leaves returns only what joins their
members, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import connected_components
from ..session import checkpoint_dir
from .frequent_keys import look_up
from .numbering import numbered
from .words import as_bytes, with_id_type

_BITS = 64
#: Fingerprints of a leaf, and nodes below an upper node.
_LEAF = 256
_FANOUT = 16
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text; 0 without words.

    A-Z count as lower case, blanks separate words, and a text of fewer words is one run.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, _SEED) for run in runs), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(_BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def text_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, print) for every row; the fingerprint's 64 bits are held as a signed number."""

    def scan(batches):
        for batch in batches:
            prints = np.array([simhash(text, shingle_words) for text in as_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [id_col, "print"])

    schema = with_id_type(docs, id_col, T.StructField("print", T.LongType()))
    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def gray_rank(value: Column) -> Column:
    """The place of a 64-bit number in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _turned(value: Column, bits: int) -> Column:
    """The number with its highest ``bits`` bits moved to the end."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, _BITS - bits)) if bits else value


def _close_groups(prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint the first one of those it is linked with, directly or through others."""
    near = np.bitwise_count(prints[:, None] ^ prints) <= most_bits
    label = np.arange(len(prints))
    while True:
        least = np.where(near, label, len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _edges(old: np.ndarray, new: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """What ties each old label to its new one, each once."""
    changed = old != new
    pairs = np.unique(np.stack([old[changed], new[changed]]), axis=1)
    return pa.array(pairs[0]), pa.array(pairs[1])


def _within_leaves(leaves: DataFrame, most_bits: int) -> DataFrame:
    """(a, b): ties between the linked fingerprints of each leaf."""

    def compare(batches):
        for batch in batches:
            found = []
            for members in batch.column(0):
                prints = members.values.to_numpy()
                found.append(_edges(prints, prints[_close_groups(prints.view(np.uint64), most_bits)]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(side) for side in zip(*found, strict=True)], ["a", "b"])

    return leaves.select("members").mapInArrow(compare, "a long, b long")


def _between_leaves(pairs: DataFrame, leaves: DataFrame, most_bits: int) -> DataFrame:
    """(a, b): ties that join linked fingerprints of the two leaves of each pair."""

    def compare(batches):
        for batch in batches:
            found = []
            for one, two in zip(batch.column(0), batch.column(1), strict=True):
                sides = [side.values.to_numpy() for side in (one, two)]
                alone = np.concatenate([side[_close_groups(side.view(np.uint64), most_bits)] for side in sides])
                prints = np.concatenate(sides)
                found.append(_edges(alone, alone[_close_groups(prints.view(np.uint64), most_bits)]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(side) for side in zip(*found, strict=True)], ["a", "b"])

    for side in ("one", "two"):
        pairs = pairs.join(leaves.select("tile", F.col("node").alias(side), F.col("members").alias(f"members_{side}")), ["tile", side])
    return pairs.select("members_one", "members_two").mapInArrow(compare, "a long, b long")


def _close_leaves(leaves: DataFrame, most_bits: int) -> DataFrame:
    """(tile, one, two): pairs of leaves of a tile whose shared bits allow a link, found from the top of the index."""
    levels = [leaves.select("tile", "node", "all_set", "some_set")]
    widest = levels[0].agg(F.max("node")).first()[0] or 0
    while widest:
        widest //= _FANOUT
        above = levels[-1].groupBy("tile", F.floor(F.col("node") / _FANOUT).alias("node"))
        levels.append(above.agg(F.bit_and("all_set").alias("all_set"), F.bit_or("some_set").alias("some_set")).checkpoint())
    pairs = levels.pop().select("tile", F.col("node").alias("one"), F.col("node").alias("two"))
    for below in reversed(levels):
        for side in ("one", "two"):
            children = below.select(
                "tile", F.floor(F.col("node") / _FANOUT).alias(side), F.col("node").alias(f"_{side}"),
                F.col("all_set").alias(f"all_{side}"), F.col("some_set").alias(f"some_{side}"),
            )
            pairs = pairs.join(children, ["tile", side])
        differing = [F.col(f"all_{x}").bitwiseAND(F.bitwise_not(f"some_{y}")) for x, y in (("one", "two"), ("two", "one"))]
        possible = F.bit_count(differing[0].bitwiseOR(differing[1])) <= most_bits
        pairs = pairs.where((F.col("_one") <= F.col("_two")) & possible)
        pairs = pairs.select("tile", F.col("_one").alias("one"), F.col("_two").alias("two")).checkpoint()
    return pairs.where("one < two")


def linked_fingerprints(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """(a, b): ties that join all distinct fingerprints in ``print`` that differ in at most ``most_bits`` bits.

    Linked fingerprints are tied directly or through others, so the ties are few even
    where very many fingerprints lie close together.
    """
    stretches = most_bits + 1
    width = _BITS // stretches
    turned = F.array(*(gray_rank(_turned(F.col("print"), i * width)) for i in range(stretches)))
    filed = prints.select("print", F.posexplode(turned).alias("turn", "rank"))
    # The highest bits of a Gray rank are those of the number, so a tile is a stretch with its value.
    tile = F.shiftrightunsigned("rank", _BITS - width) * stretches + F.col("turn")
    placed = numbered(filed.select("print", "rank", tile.alias("tile")), "tile", ["rank"]).where("_places > 1")
    leaves = placed.groupBy("tile", F.floor(F.col("_place") / _LEAF).alias("node")).agg(
        F.collect_list("print").alias("members"), F.bit_and("print").alias("all_set"), F.bit_or("print").alias("some_set")
    )
    leaves = leaves.checkpoint()
    several = leaves.join(leaves.where("node = 1").select("tile"), "tile", "left_semi").checkpoint()
    between = _between_leaves(_close_leaves(several, most_bits), several, most_bits)
    return _within_leaves(leaves.where(F.size("members") > 1), most_bits).union(between).distinct()


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest id reachable through
    fingerprints that differ in at most ``most_bits`` bits, the row's own included.  NULL and empty
    texts have the fingerprint zero and link like any other.  Repeated rows each give a row.  Rows
    with a NULL id take part and never name a component, unless no member has an id.  Other
    columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = text_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    prints = rows.groupBy("print").agg(F.min(id_col).alias("least"), F.count("*").alias("copies")).checkpoint()
    ties = linked_fingerprints(prints, most_bits).checkpoint()
    ends = ties.select(F.xxhash64("a", "b").alias("link"), F.explode(F.array("a", "b")).alias("print"))
    groups = prints.join(connected_components(ends, node="print", link="link"), "print", "left")
    groups = groups.withColumn("component", F.coalesce("component", "print"))
    first = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(first, "component").select("print", "copies", "component_id").checkpoint()
    found = look_up(rows, named, "print")
    return found.select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
