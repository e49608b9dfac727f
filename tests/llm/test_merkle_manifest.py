"""Merkle manifests against trees built leaf by leaf."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ambientlens.llm.merkle_manifest import fold, merkle_manifest, record_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and for every leaf its siblings one after another."""
    below, proofs, at = leaves, ["" for _ in leaves], list(range(len(leaves)))
    while len(below) > 1:
        for i, place in enumerate(at):
            run = place - place % fanout
            proofs[i] += "".join(below[run:place] + below[place + 1 : run + fanout])
        below = [sha("".join(below[i : i + fanout])) for i in range(0, len(below), fanout)]
        at = [place // fanout for place in at]
    return below[0], proofs


def plain_manifest(rows, fanout):
    groups = {}
    for key, source, text in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)))
        groups.setdefault(source, []).append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(groups[s])], fanout) for s in order}
    root, above = plain_tree([trees[s][0] for s in order], fanout)
    return root, sorted(
        (leaf, trees[s][0], proof + above[i])
        for i, s in enumerate(order)
        for (*_, leaf), proof in zip(sorted(groups[s]), trees[s][1], strict=True)
    )


@pytest.mark.parametrize("fanout, height", [(3, 1), (3, 2), (3, 8), (2, 1)])
def test_roots_and_proofs_equal_a_plain_tree(spark, fanout, height):
    rows = [(i, "hot", f"text {i} ä\n") for i in range(100)] + [(200 + i, f"s{i % 5}", "x" * i) for i in range(23)]
    rows += [(300, None, None), (301, None, ""), (None, "s1", "no id"), (302, "", "empty name"), (303, "é", "y"), (200, "s0", ""), (200, "s0", "")]
    table = spark.createDataFrame([(*row, "z") for row in rows], "doc_id long, source string, text string, root string").repartition(5)
    found = merkle_manifest(
        table, record_digest([F.col("doc_id"), F.col("text")]), carry={"size": F.length("text")}, fanout=fanout, height=height
    )
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    root, expected = plain_manifest(rows, fanout)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert sorted((r.leaf, r.subroot, "".join(s.left + s.right for s in r.proof)) for r in found) == expected
    assert sorted(r.size for r in found if r.size is not None) == sorted(len(t) for *_, t in rows if t is not None)


def test_one_row_is_its_own_root_and_no_row_has_none(spark):
    table = spark.createDataFrame([(1, "s", "t")], "doc_id long, source string, text string")
    digest = record_digest([F.col("text")])
    (row,) = merkle_manifest(table, digest).collect()
    assert row.leaf == row.subroot == row.root == sha("1:t") and row.proof == []
    assert merkle_manifest(table.limit(0), digest).collect() == []
