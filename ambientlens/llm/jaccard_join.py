"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Every document is the set of its distinct word n-grams.  Two documents link when
their sets' similarity reaches a given share; documents linked directly or through
others form a component.  The join is exact:

1.  Equal sets are one node from the start, whatever the number of copies.
2.  n-grams are ordered by rarity (a fixed-size table of counts over all
    documents).  Two sets similar enough share one of the rarest few of each, so
    only these become postings.
3.  Postings meet in *tiles*: one n-gram and one band of set sizes.  Sizes of
    linked sets differ by a bounded factor, so a set meets its own and the next band.
4.  A pair of a tile is screened by hashed bitmap signatures, whose differing bits
    bound the overlap from above, and survivors are verified on the whole sorted arrays,
    which are shuffled for these alone.

Large groups of near copies never become a list of all their pairs: the nodes of a
large tile are compared inside tasks, two bounded blocks at a time, and only pairs that
join something are returned.  Where even that would be too many comparisons, each node is
first compared with one anchor of its tiles, in rounds that merge most of the group.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import connected_components
from ..session import checkpoint_dir
from .arrow_batches import small_batches
from .hash_filter import keep_possible
from .words import as_bytes, hashed_words, shingles

#: Counts of n-grams by their hashes, and how many of these travel together.
_BUCKETS = 1 << 18
_BLOCK = 1 << 12
_MIN_SIGNATURE_BITS = 256
#: Pairs of tiles that cost less to examine at once than another round of anchors.
_PAIRS_PER_ROUND = 50_000_000
#: Nodes of a tile up to which its pairs are listed; larger tiles are compared in blocks.
_LISTED_NODES = 64
#: Most nodes of a block, and most bytes of their sets, on average over the blocks of a tile.
_BLOCK_NODES = 500
_BLOCK_BYTES = 4_000_000


def _sets(column, size: int) -> Iterator[np.ndarray]:
    for words, _, _ in hashed_words(as_bytes(column)):
        members = np.sort(shingles(words, size))
        yield members[np.append(True, members[1:] != members[:-1])[: len(members)]]


def _node(members: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signature(members: np.ndarray) -> bytes:
    """Parities of the members' hashed places, in a power of two bits that follows the set's size."""
    bits = max(_MIN_SIGNATURE_BITS, 1 << (len(members) // 2).bit_length())
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """A lower bound on the number of members that only one of the two sets has."""
    if len(a) < len(b):
        a, b = b, a
    x = int.from_bytes(a, "little")
    bits = 8 * len(a)
    while bits > 8 * len(b):  # halves fold onto each other: places are taken modulo the bits
        bits //= 2
        x = (x >> bits) ^ (x & ((1 << bits) - 1))
    return (x ^ int.from_bytes(b, "little")).bit_count()


def _row_key(id_col: str, text_col: str):
    """A digest of a row's id and text, by which rows with equal or missing ids are told apart."""
    parts = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in (id_col, text_col))
    return F.md5(F.concat_ws(" ", *parts).cast("binary")).alias("row_key")


def document_nodes(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """(id, row_key, n_shingles, node) for every row, and (block, seen): how often n-grams of each bucket occur."""
    id_type = docs.schema[id_col].dataType

    def profile(batches):
        counts = np.zeros(_BUCKETS, dtype=np.int64)
        for batch in batches:
            sizes, nodes = [], []
            for members in _sets(batch.column(2), shingle_words):
                np.add.at(counts, (members >> np.uint64(46)).astype(np.int64), 1)
                sizes.append(len(members))
                nodes.append(_node(members) if len(members) else None)
            none = [pa.nulls(len(sizes), kind) for kind in (pa.int64(), pa.binary())]
            found = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found, *none], names)
        blocks = counts.reshape(-1, _BLOCK)
        none = pa.nulls(len(blocks), pa.int64())
        seen = pa.array([block.tobytes() for block in blocks], pa.binary())
        empty = [none.cast(id_arrow), none.cast(pa.string()), none, none]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(np.arange(len(blocks))), seen], names)

    from pyspark.sql.pandas.types import to_arrow_type

    id_arrow = to_arrow_type(id_type)

    def add_up(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(seen, np.int64)
        yield pa.RecordBatch.from_pydict({"block": [*total], "seen": [x.tobytes() for x in total.values()]}, block_schema)

    names = [id_col, "row_key", "n_shingles", "node", "block", "seen"]
    block_schema = pa.schema([("block", pa.int64()), ("seen", pa.binary())])
    schema = T.StructType([T.StructField(id_col, id_type)]).add("row_key", "string")
    schema = T.StructType(schema.fields + [T.StructField(n, T.LongType()) for n in names[2:5]]).add("seen", T.BinaryType())
    both = docs.select(id_col, _row_key(id_col, text_col), text_col).mapInArrow(profile, schema).checkpoint()
    return (
        both.where("block IS NULL").select(id_col, "row_key", "n_shingles", "node"),
        both.where("block IS NOT NULL").select("block", "seen").repartition("block").mapInArrow(add_up, "block long, seen binary"),
    )


def _postings(docs: DataFrame, text_col: str, shingle_words: int, rarity: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The rarest n-grams of every set, enough that linked sets have one in common: (gram, node, n, rank)."""
    seen = np.zeros((_BUCKETS // _BLOCK, _BLOCK), dtype=np.int64)
    for row in rarity.collect():  # counts of a fixed number of buckets
        seen[row["block"]] = np.frombuffer(row["seen"], np.int64)
    seen = seen.ravel()
    table = docs.sparkSession.sparkContext.broadcast(seen)
    num, den = share

    def post(batches):
        done = set()  # sets of this task; copies in other tasks are merged later
        for batch in batches:
            grams, nodes, sizes, ranks = [], [], [], []
            for members in _sets(batch.column(0), shingle_words):
                if not len(members) or (node := _node(members)) in done:
                    continue
                done.add(node)
                n = len(members)
                kept = n - -(-num * n // den) + 1
                rare = members[np.lexsort((members, table.value[(members >> np.uint64(46)).astype(np.int64)]))[:kept]]
                grams.append(rare.view(np.int64))
                nodes.append(np.full(kept, node, dtype=np.int64))
                sizes.append(np.full(kept, n, dtype=np.int32))
                ranks.append(np.arange(kept, dtype=np.int32))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (grams, nodes, sizes, ranks)], ["gram", "node", "n", "rank"]
                )

    return docs.select(text_col).mapInArrow(post, "gram long, node long, n int, rank int")


def _keep_shared(batches):
    """Of postings sorted by n-gram and node: each once, and only those whose n-gram several nodes have."""
    held, held_shared = None, False  # the last posting, which may share its n-gram with the next batch
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        gram, node = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        new = np.append(True, (gram[1:] != gram[:-1]) | (node[1:] != node[:-1]))[: len(gram)]
        rows, gram = rows.filter(pa.array(new)), gram[new]
        if not len(gram):
            continue
        same = gram[1:] == gram[:-1]
        shared = np.append(same, False) | np.append(held_shared, same)
        yield rows.slice(0, len(gram) - 1).filter(pa.array(shared[:-1], pa.bool_()))
        held, held_shared = rows.slice(len(gram) - 1), bool(shared[-1])
    if held_shared:
        yield held


def _sets_of(docs: DataFrame, text_col: str, shingle_words: int, wanted: DataFrame, pack: Callable[[np.ndarray], bytes]) -> DataFrame:
    """(node, n, packed) for the nodes of ``wanted``, each once: the set's size, and what ``pack`` makes of it."""

    def emit(batches):
        done = set()
        for batch in batches:
            rows = []
            for members in _sets(batch.column(0), shingle_words):
                if len(members) and (node := _node(members)) not in done:
                    done.add(node)
                    rows.append((node, len(members), pack(members)))
            if rows:
                columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.binary()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in columns], ["node", "n", "packed"])

    sets = docs.select(text_col).mapInArrow(emit, "node long, n int, packed binary")
    # An inner join: the optimizer would move a semi join below the filter.
    return keep_possible(sets, "node", wanted).join(wanted, "node").dropDuplicates(["node"])


def _attach(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, packed_a, packed_b, n_a, n_b) for every pair."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("packed", "n"))), side)
    return pairs.select("a", "b", "packed_a", "packed_b", "n_a", "n_b")


def _possible(pairs: DataFrame, signatures: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) whose signatures allow enough overlap."""
    num, den = share

    def screen(batches):
        for batch in batches:
            sides = [batch.column(i).to_pylist() for i in range(2, 6)]
            possible = [
                (den + num) * (n + m - _differing_bits(x, y)) >= 2 * num * (n + m) for x, y, n, m in zip(*sides, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(possible, pa.bool_()))

    return _attach(pairs, signatures).mapInArrow(screen, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    num, den = share

    def verify(batches):
        for batch in batches:
            same = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                same.append(den * common >= num * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(same, pa.bool_()))

    return _attach(pairs, sets).mapInArrow(verify, "a long, b long")


def _linked_in_blocks(tiles: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) that join all linked nodes of large tiles, few more than there are nodes.

    A tile's nodes are dealt into blocks, and every two blocks meet in one task, which compares
    signatures as arrays and whole sets only where the nodes are not yet joined.
    """
    num, den = share

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")  # tiles with the same nodes then return the same pairs
        nodes, label = (table.column(name).to_numpy().copy() for name in ("node", "component"))
        members = [np.frombuffer(x, np.uint64) for x in table.column("packed").to_pylist()]
        n = np.array([len(x) for x in members])
        bits = max(_MIN_SIGNATURE_BITS, 1 << int(n.max() // 2).bit_length())
        signatures = np.empty((len(members), bits // 8), dtype=np.uint8)
        for i, x in enumerate(members):
            signatures[i] = np.packbits((np.bincount((x & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))
        signatures = signatures.view(np.uint64)
        found = []
        for i in range(len(nodes) - 1):
            rest = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
            differing = np.bitwise_count(signatures[rest] ^ signatures[i]).sum(axis=1, dtype=np.int64)
            both = n[rest] + n[i]
            for j in rest[(den + num) * (both - differing) >= 2 * num * both].tolist():
                if label[i] != label[j]:
                    common = len(np.intersect1d(members[i], members[j], assume_unique=True))
                    if den * common >= num * (n[i] + n[j] - common):
                        found.append((nodes[i], nodes[j]))
                        label[label == label[j]] = label[i]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    blocks = F.ceil(F.greatest(F.col("all") / _BLOCK_NODES, 8 * F.col("members") / _BLOCK_BYTES)).cast("int")
    dealt = tiles.select("gram", "node", "component", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"), blocks.alias("blocks"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    meeting = dealt.select("gram", "node", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    return meeting.join(sets.select("node", "packed"), "node").groupBy("gram", "x", "y").applyInArrow(compare, "a long, b long")


def _tiles(postings: DataFrame, share: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Both sides of the tile join: every posting in its own band, and in its own and the next one."""
    width = math.log(share[1] / share[0])
    band = F.floor(F.log(F.col("n").cast("double")) / F.lit(width) + F.lit(1e-9))
    own = postings.withColumn("band", band)
    return own, own.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))


def _similar_sizes(x: str, y: str, share: tuple[int, int]):
    """Sizes and ranks that allow enough overlap, given that ``x`` and ``y`` share the n-gram at their ranks."""
    num, den = share
    left = F.least(F.col(f"{x}.n") - F.col(f"{x}.rank"), F.col(f"{y}.n") - F.col(f"{y}.rank"))
    return left * (num + den) >= (F.col(f"{x}.n") + F.col(f"{y}.n")) * num


def jaccard_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    share: tuple[int, int] = (8, 10),
) -> DataFrame:
    """(id, n_shingles, component_id, component, row_key) for every row of ``docs``.

    ``share`` is the least similarity as a fraction.  ``component_id`` is the
    smallest id reachable through links, the row's own included.  NULL and empty
    texts have no n-grams and link with nothing; a text of fewer than
    ``shingle_words`` words is one n-gram.  Repeated rows link with each other and
    each gives a row.  Rows with a NULL id take part and never name a component,
    unless no member has an id.  ``component`` numbers components (NULL without n-grams), and
    ``row_key`` is a digest of id and text.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    with small_batches(docs.sparkSession):
        rows, labels = _labelled(docs, id_col, text_col, shingle_words, share)
    grouped = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min(id_col).alias("component_id"))
    return grouped.join(first, "component", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"), "component", "row_key"
    )


def _labelled(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, share: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """The rows with their nodes, and (node, component) for every node that may have links."""
    rows, rarity = document_nodes(docs, id_col, text_col, shingle_words)
    postings = _postings(docs, text_col, shingle_words, rarity, share).repartition("gram").sortWithinPartitions("gram", "node")
    postings = postings.mapInArrow(_keep_shared, postings.schema).checkpoint()
    nodes = postings.select("node").distinct()

    def fetch(pack: Callable[[np.ndarray], bytes], *nodes: DataFrame) -> DataFrame:
        wanted = functools.reduce(DataFrame.union, nodes).toDF("node").distinct()
        return _sets_of(docs, text_col, shingle_words, wanted, pack).checkpoint()

    def screen(pairs: DataFrame) -> DataFrame:
        return _possible(pairs, fetch(_signature, pairs.select("a"), pairs.select("b")), share).checkpoint()

    labels = nodes.withColumn("component", F.col("node"))
    links, before = None, math.inf
    for turn in itertools.count():
        named, pairs = _mixed_tiles(postings, labels)
        # Another round pays as long as it settles at least half of what is left.
        if pairs <= _PAIRS_PER_ROUND or pairs > before / 2:
            break
        before = pairs
        tried = screen(_anchor_pairs(named, share, turn).checkpoint())
        found = _linked(tried, fetch(np.ndarray.tobytes, tried.select("a"), tried.select("b")), share).checkpoint()
        links = found if links is None else links.union(found)
        labels = _components(nodes, links)
    if pairs:
        own, both = _tiles(named.where(F.col("all") <= _LISTED_NODES), share)
        x, y = own.alias("x"), both.alias("y")
        near = (
            x.join(
                y,
                (F.col("x.gram") == F.col("y.gram"))
                & (F.col("x.band") == F.col("y.band"))
                & (F.col("x.component") != F.col("y.component"))
                & ((F.col("x.n") > F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.node") > F.col("y.node"))))
                & _similar_sizes("x", "y", share),
            )
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
            .distinct()
            .checkpoint()
        )
        large = named.where(F.col("all") > _LISTED_NODES)
        near = screen(near)
        sets = fetch(np.ndarray.tobytes, near.select("a"), near.select("b"), large.select("node"))
        found = _linked(near, sets, share).union(_linked_in_blocks(large, sets, share)).distinct().checkpoint()
        labels = _components(nodes, found if links is None else links.union(found))
    return rows, labels


def _mixed_tiles(postings: DataFrame, labels: DataFrame) -> tuple[DataFrame, int]:
    """Postings of n-grams that occur in different components, and how many pairs of these there are."""
    named = postings.join(labels, "node")
    sizes = named.groupBy("gram", "component").agg(F.count("*").alias("k"), F.sum("n").alias("members"))
    same = F.sum(F.col("k") * F.col("k")).alias("same")
    mixed = sizes.groupBy("gram").agg(F.sum("k").alias("all"), same, F.sum("members").alias("members"))
    mixed = mixed.where("all * all > same").checkpoint()
    pairs = mixed.agg(F.sum((F.col("all") * F.col("all") - F.col("same")) / 2)).first()[0]
    return named.join(mixed.select("gram", "all", "members"), "gram").checkpoint(), int(pairs or 0)


def _anchor_pairs(named: DataFrame, share: tuple[int, int], round_no: int) -> DataFrame:
    """For each node the first anchor among its tiles that is in another component: at most one pair a node."""
    turn = F.xxhash64("node", F.lit(round_no))
    own, both = _tiles(named.withColumn("turn", turn), share)
    anchors = own.groupBy("gram", "band").agg(F.min("turn").alias("turn"))
    anchors = own.join(anchors, ["gram", "band", "turn"])
    x, y = both.alias("x"), anchors.alias("y")
    return (
        x.join(
            y,
            (F.col("x.gram") == F.col("y.gram"))
            & (F.col("x.band") == F.col("y.band"))
            & (F.col("x.component") != F.col("y.component"))
            & _similar_sizes("x", "y", share),
        )
        .groupBy(F.col("x.node").alias("a"))
        .agg(F.min_by(F.col("y.node"), F.col("y.turn")).alias("b"))
    )


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) for all nodes, linked or not."""
    edge = F.struct("a", "b")
    ends = links.select(F.xxhash64(edge).alias("link"), F.explode(F.array("a", "b")).alias("node"))
    found = connected_components(ends, node="node", link="link")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component")).checkpoint()


def one_per_component(docs: DataFrame, components: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each component, and every row without n-grams, with all their columns.

    The row with the smallest id stays, NULL last, and of rows with that id the one with the smallest
    digest.  Of rows equal in id and text one stays.
    """
    order = F.struct(F.col(id_col).isNull(), id_col, "row_key")
    linked = components.where("component IS NOT NULL").groupBy("component").agg(F.min(order)["row_key"].alias("row_key"))
    kept = linked.select("row_key").union(components.where("component IS NULL").select("row_key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_row"), _row_key(id_col, text_col))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("_row.*")
