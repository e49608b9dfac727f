"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from ambientlens.llm import simhash_index
from ambientlens.llm.simhash_index import linked_fingerprints, simhash_components
from document_tables import docs  # a fixture


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], most_bits: int) -> list[int]:
    """For each number the index of the first in its group."""
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= most_bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_components_equal_those_of_all_pairs(docs):
    draw = random.Random(4)
    base = [f"Wort{draw.randrange(900)}" for _ in range(400)]
    rows = [(i, " ".join("neu" if j % 131 == i else word for j, word in enumerate(base))) for i in range(1, 60)]
    rows += [(100 + i, " ".join(f"w{draw.randrange(50)}" for _ in range(i))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "ONE two"), (204, "one\x0bTWO"), (205, "a\x1cb c d e"), (206, "x y " * 70000), (7, rows[6][1])]
    found = simhash_components(docs(rows, extra="print")).collect()
    prints = [plain_simhash(text) for _, text in rows]
    least = {}
    groups = plain_groups(prints, 3)
    for group, (key, _) in zip(groups, rows, strict=True):
        least[group] = min(key, least.get(group, key))
    expected = sorted((key, f"{p:016x}", least[g]) for (key, _), p, g in zip(rows, prints, groups, strict=True))
    assert sorted(tuple(r) for r in found) == expected


@pytest.mark.parametrize("most_bits, leaf, fanout", [(3, 4, 2), (3, 256, 16), (1, 3, 3)])
def test_close_fingerprints_are_joined_in_many_small_leaves(spark, monkeypatch, most_bits, leaf, fanout):
    monkeypatch.setattr(simhash_index, "_LEAF", leaf)
    monkeypatch.setattr(simhash_index, "_FANOUT", fanout)
    draw = random.Random(most_bits)
    centres = [draw.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    prints = set(centres)
    for centre in centres:
        for _ in range(25):
            prints.add(centre ^ sum(1 << bit for bit in draw.sample(range(64), draw.randrange(1, 6))))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    ties = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), most_bits).collect()
    place = {p: i for i, p in enumerate(signed)}
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for tie in ties:
        x, y = find(place[tie.a]), find(place[tie.b])
        root[max(x, y)] = min(x, y)
    assert [find(i) for i in range(len(prints))] == plain_groups(prints, most_bits)


def test_rows_without_an_id_name_no_group_and_an_empty_table_has_none(docs):
    table = docs([(None, "one two three four"), (4, "one two three four"), (None, "quite another text here")])
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_components(table).collect()) == [(0, 0), (0, 4), (4, 4)]
    assert simhash_components(table.limit(0)).collect() == []
