"""A Merkle manifest: one root for a whole collection, and for every record the path that proves it.

Records of a group are leaves in the order of their ids, and every few neighbours become the
digest of their digests until one is left; the groups' roots form a tree above them in the same way.

The leaves are cut into blocks that are whole subtrees.  A task hashes a block to its
root, then blocks swap roots as in a butterfly network: in each round a block asks one block of
every neighbouring subtree for that subtree's root, and hashes their common ancestor itself.  All
blocks below an ancestor hash it, so each ends with its complete upper path, the work is spread
evenly, and nothing has to be passed down from the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir
from .numbering import numbered

_PATH = "array<struct<left:string,right:string>>"
_HELPERS = ("_tree", "_block", "_place", "_places", "_digest")


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of a record in hexadecimal: each value's length in bytes, a colon and the value, or ``-`` for NULL."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def _levels(digests: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """All levels of a subtree from its leaves to its root; ``height`` counts those above the leaves, None up to one node."""
    levels = [digests]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        runs = ("".join(below[i : i + fanout]) for i in range(0, len(below), fanout))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _subtree(table: pa.Table, fanout: int, height: int) -> tuple[pa.Table, list[list[str]]]:
    """A block's rows in order, and its levels: a tree with other blocks has all blocks equally high."""
    table = table.sort_by("_place")
    alone = table.column("_places")[0].as_py() <= fanout**height
    return table, _levels(table.column("_digest").to_pylist(), fanout, None if alone else height)


def _block_roots(leaves: DataFrame, fanout: int, height: int) -> DataFrame:
    """(tree, block, blocks, root) for every block of leaves."""
    size = fanout**height

    def root(table: pa.Table) -> pa.Table:
        table, levels = _subtree(table, fanout, height)
        blocks = -(-table.column("_places")[0].as_py() // size)
        own = table.slice(0, 1).select(["_tree", "_block"])
        return own.append_column("_blocks", pa.array([blocks], pa.int64())).append_column("_root", pa.array(levels[-1]))

    parts = leaves.select(*_HELPERS).groupBy("_tree", "_block")
    return parts.applyInArrow(root, "_tree string, _block long, _blocks long, _root string")


def _swap_roots(blocks: DataFrame, below: int, fanout: int) -> DataFrame:
    """One round: ``below`` blocks lie under each subtree root that is swapped."""
    own = F.floor(F.col("_block") / below)
    first = F.floor(own / fanout) * fanout
    last = F.least(first + fanout - 1, F.floor((F.col("_blocks") - 1) / below))

    def ask(subtree: Column) -> Column:
        start = subtree * below
        # The last subtree may have fewer blocks, which then share the questions evenly.
        held = F.least(F.lit(below), F.col("_blocks") - start)
        return F.struct(subtree.alias("subtree"), (start + F.col("_block") % below % held).alias("of"))

    asked = blocks.where(F.col("_blocks") > below).select("_tree", "_block", F.inline(F.transform(F.sequence(first, last), ask)))
    holders = blocks.select("_tree", F.col("_block").alias("of"), "_root")
    answers = asked.join(holders, ["_tree", "of"]).groupBy("_tree", "_block").agg(F.array_sort(F.collect_list(F.struct("subtree", "_root"))).alias("_run"))

    def roots(which) -> Column:
        return F.array_join(F.transform(F.filter("_run", which), lambda node: node["_root"]), "")

    step = F.struct(roots(lambda node: node["subtree"] < own).alias("left"), roots(lambda node: node["subtree"] > own).alias("right"))
    joined = F.sha2(roots(lambda node: F.lit(True)).cast("binary"), 256)
    found = F.col("_run").isNotNull()
    return blocks.join(answers, ["_tree", "_block"], "left").select(
        "_tree", "_block", "_blocks",
        F.when(found, joined).otherwise(F.col("_root")).alias("_root"),
        F.when(found, F.concat("_path", F.array(step))).otherwise(F.col("_path")).alias("_path"),
    )


def _climb(blocks: DataFrame, fanout: int) -> DataFrame:
    """``blocks`` with the root of their whole tree and the path to it."""
    state = blocks.withColumn("_path", F.expr(f"cast(array() as {_PATH})")).checkpoint()
    most = state.agg(F.max("_blocks")).first()[0] or 1
    below = 1
    while below < most:
        state = _swap_roots(state, below, fanout).checkpoint()
        below *= fanout
    return state


def _finish(leaves: DataFrame, upper: DataFrame, fanout: int, height: int) -> DataFrame:
    """``leaves`` with the other columns of their block in ``upper``, and their whole ``proof``."""
    kept = [f for f in leaves.schema if f.name not in _HELPERS]
    added = [f for f in upper.schema if f.name not in ("_tree", "_block", "_path")]
    names = [f.name for f in kept + added] + ["proof"]

    def prove(table: pa.Table, block: pa.Table) -> pa.Table:
        table, levels = _subtree(table, fanout, height)
        above = [(step["left"], step["right"]) for step in block.column("_path")[0].as_py()]
        sides = []
        for level in levels[:-1]:
            runs = [(i - i % fanout, i) for i in range(len(level))]
            sides.append([("".join(level[start:i]), "".join(level[i + 1 : start + fanout])) for start, i in runs])
        steps = [[side[i // fanout**j] for j, side in enumerate(sides)] + above for i in range(len(table))]
        left, right = (pa.array([step[side] for path in steps for step in path], pa.string()) for side in (0, 1))
        ends = pa.array(np.arange(len(table) + 1, dtype=np.int32) * (len(sides) + len(above)))
        proof = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([left, right], ["left", "right"]))
        shared = [pa.repeat(block.column(f.name)[0], len(table)) for f in added]
        return pa.table([*(table.column(f.name) for f in kept), *shared, proof], names=names)

    schema = T.StructType(kept + added).add("proof", T._parse_datatype_string(_PATH))
    return leaves.groupBy("_tree", "_block").cogroup(upper.groupBy("_tree", "_block")).applyInArrow(prove, schema)


def merkle_manifest(
    docs: DataFrame,
    digest: Column,
    id_col: str = "doc_id",
    group_col: str = "source",
    carry: Mapping[str, Column] | None = None,
    fanout: int = 3,
    height: int = 8,
) -> DataFrame:
    """(id, leaf, the columns of ``carry``, subroot, root, proof) for every row.

    ``digest`` is a row's leaf, in hexadecimal.  ``subroot`` is the root of the row's group,
    ``root`` that of all groups in the order of their texts, NULL first.  ``proof`` lists from the
    leaf upwards the digests left and right of the path, so ``fold`` of the leaf gives the root.
    NULL ids come first and rows with equal ids are in the order of their leaves, so repeated rows
    are leaves of their own.  A table of one row has an empty proof; an empty table gives no
    rows.  Blocks have ``fanout ** height`` leaves, which changes the cost but no result.
    """
    checkpoint_dir(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    more = {name: column.alias(name) for name, column in (carry or {}).items()}
    rows = docs.select(tree.alias("_tree"), digest.alias("_digest"), F.col(id_col), *more.values())
    leaves = _in_blocks(rows, id_col, fanout**height).withColumn("leaf", F.col("_digest"))
    blocks = _climb(_block_roots(leaves, fanout, height), fanout)

    groups = blocks.where("_block = 0").select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), F.col("_root").alias("_digest"))
    groups = _in_blocks(groups, "_group", fanout**height)
    tops = _climb(_block_roots(groups, fanout, height), fanout).withColumnRenamed("_root", "root").drop("_blocks")
    tops = _finish(groups, tops, fanout, height).withColumnRenamed("_group", "_tree")

    upper = blocks.join(tops, "_tree").select("_tree", "_block", F.concat("_path", "proof").alias("_path"), F.col("_root").alias("subroot"), "root")
    return _finish(leaves, upper, fanout, height).select(id_col, "leaf", *more, "subroot", "root", "proof")


def _in_blocks(rows: DataFrame, order: str, size: int) -> DataFrame:
    return numbered(rows, "_tree", [order, "_digest"]).withColumn("_block", F.floor(F.col("_place") / size))
