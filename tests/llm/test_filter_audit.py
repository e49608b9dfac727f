"""Filter interactions against a plain count of every order."""

from __future__ import annotations

import itertools
from collections import Counter

from pyspark.sql import functions as F

from ambientlens.llm.filter_audit import audit_filters, mark_later_copies

FILTERS = "ABCD"


def plain_audit(rows):
    """``rows``: (part, letters of the filters a row fails, whether it is good)."""
    out = {}
    for part in {row[0] or "" for row in rows}:
        own = [(set(fails), good) for p, fails, good in rows if (p or "") == part]
        removed_in = Counter()
        for order in itertools.permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[0]]
                before = [row for row in own if name in row[0]]
                left = [row for row in left if name not in row[0]]
                only = sum(fails == {name} for fails, _ in own)
                lost = sum(good for _, good in removed)
                removed_in[name] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), len(before) - len(removed), only, lost]
        for (p, order, step), found in out.items():
            if p == part:
                found.append(removed_in[order[step - 1]])
    return {key: tuple(found) for key, found in out.items()}


def test_every_order_equals_a_plain_count(spark):
    rows = [(["en", "de", None, ""][i % 4], "".join(c for j, c in enumerate(FILTERS) if i * (j + 3) % 5 < 2 or i % 7 == 0), i % 3 == 0) for i in range(90)]
    rows += [("fr", "", False), ("en", "ABCD", True), ("en", "ABCD", True)]
    table = spark.createDataFrame(rows, "part string, mask string, good boolean")
    failures = {name: F.col("mask").contains(name) for name in FILTERS}
    found = audit_filters(table, F.col("part"), failures, {"good_lost": F.when(F.col("good"), True)}).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in found}
    assert len(found) == len(got) == 4 * 24 * 4
    assert got == plain_audit(rows)


def test_an_empty_table_has_no_parts(spark):
    table = spark.createDataFrame([], "part string, bad boolean")
    assert audit_filters(table, F.col("part"), {"A": F.col("bad")}, {}).collect() == []


def test_only_rows_with_a_smaller_twin_are_later_copies(spark):
    rows = [(3, "x"), (1, "x"), (1, "x"), (None, "x"), (5, "y"), (None, "z"), (None, "z"), *((i, "often") for i in range(100, 140))]
    found = mark_later_copies(spark.createDataFrame(rows, "doc_id long, digest string"), "doc_id", "digest").collect()
    assert len(found) == len(rows)
    assert sorted(r.doc_id for r in found if r.later_copy) == [3, *range(101, 140)]
