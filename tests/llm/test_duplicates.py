"""Near duplicates, repeated passages and benchmark windows against plain Python versions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ambientlens.llm import jaccard_join
from ambientlens.llm.decontaminate import benchmark_overlap, drop_contaminated
from ambientlens.llm.jaccard_join import jaccard_components, one_per_component
from ambientlens.llm.line_dedup import drop_repeated_passages, line_chunks
from ambientlens.llm.suffix_dedup import repeated_passages
from document_tables import docs  # a fixture


def prose(seed: int, words: int, vocabulary: int = 5000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


def edited(words: list[str], places: list[int]) -> list[str]:
    return [f"new{i}" if i in places else word for i, word in enumerate(words)]


ODD = [(900, None), (901, ""), (902, "   \n\t "), (903, "Word"), (904, "word"), (None, "a text without an id at all"), (905, "x " * 3000)]


def components(texts: dict, size: int, num: int, den: int) -> dict:
    """Every pair compared."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {key: (len(sets[key]), find(key)) for key in sets}


@pytest.mark.parametrize("limits", [{}, {"_PAIRS_PER_ROUND": 5}, {"_LISTED_NODES": 4, "_BLOCK_NODES": 7}])
def test_components_equal_those_of_all_pairs(docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rows = [(i, " ".join(edited(prose(1, 150), random.Random(i).sample(range(150), i % 7)))) for i in range(60)]
    rows += [(100 + i, " ".join(prose(i + 2, 20 + i))) for i in range(30)]
    rows += [(200 + i, " ".join(prose(i + 2, 20 + i)).upper()) for i in range(30)]
    rows += [row for row in ODD if row[0] is not None]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs(rows, extra="component"), shingle_words=4, share=(85, 100)).collect()}
    assert found == components(dict(rows), 4, 85, 100)


def test_one_document_of_each_component_stays(docs):
    text = " ".join(prose(1, 80))
    table = docs([(5, text), (3, text), (3, text), (9, " ".join(prose(2, 80))), (None, text), *ODD])
    kept = one_per_component(table, jaccard_components(table))
    assert kept.columns == table.columns
    ids = sorted(r.doc_id for r in kept.where("doc_id < 900").collect())
    assert ids == [3, 9]


def test_rows_without_an_id_or_with_an_id_of_another_text_are_near_duplicates_too(docs):
    text, other = " ".join(prose(1, 80)), " ".join(prose(2, 80))
    rows = [(5, text), (None, text + " end"), (None, "unlike the others in every word"), (5, text + " more"), (7, other), (7, text)]
    table = docs(rows, extra="row_key")
    found = one_per_component(table, jaccard_components(table)).collect()
    kept = sorted((r.doc_id or 0, r.text) for r in found)
    assert len(kept) == 3 and kept[0] == (0, rows[2][1]) and kept[2] == (7, other)
    assert kept[1][0] == 5 and kept[1][1] in (text, text + " more")


def test_chunks_of_equal_lines_are_cut_alike_after_an_insertion(spark):
    lines = [" ".join(prose(i, 6)) for i in range(60)]
    texts = ["\n".join(lines), "\n".join(["put before", *lines[:30], "put between", *lines[30:]])]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(line_chunks(F.col("text"), 3).alias("chunks")).collect()
    one, two = ([chunk.text for chunk in row.chunks] for row in found)
    assert ["\n".join(one), "\n".join(two)] == texts
    assert len(set(one) & set(two)) >= len(one) - 4 and max(map(len, one)) < len(texts[0]) / 3
    assert [(row.chunks[0].at, row.chunks[-1].end) for row in found] == [(1, 60), (1, 62)]


def test_no_repeated_pair_of_lines_is_left_and_every_line_stands_somewhere(docs):
    draw = random.Random(8)
    passages = [[" ".join(prose(100 * i + k, 5)) for k in range(2 + i % 9)] for i in range(12)]
    rows = []
    for key in range(80):
        lines = []
        for n in range(draw.randrange(1, 5)):
            lines += draw.choice(passages) + [f"own {key} {n}"]
        rows.append((key, "\n".join(lines)))
    found = {r.doc_id: r.text.split("\n") for r in drop_repeated_passages(docs(rows)).collect()}
    pairs = [pair for lines in found.values() for pair in zip(lines, lines[1:], strict=False)]
    assert len(pairs) == len(set(pairs))
    assert {line for lines in found.values() for line in lines if line} == {line for _, text in rows for line in text.split("\n")}


def test_repeated_lines_are_removed_wherever_they_stand(docs):
    shared = [" ".join(prose(i, 8)) for i in range(40)]
    first = [" ".join(prose(100 + i, 8)) for i in range(10)]
    second = [" ".join(prose(200 + i, 8)) for i in range(13)]
    rows = [(1, "\n".join(first + shared)), (2, "\n".join(second + shared + second[:1])), (3, "\n".join(second[:1]))]
    found = {r.doc_id: r for r in drop_repeated_passages(docs(rows + ODD)).collect()}
    assert found[1].text == rows[0][1] and found[1].removed_lines == 0
    left = found[2].text.split("\n")
    assert left[:13] == second and len(left) + found[2].removed_lines == 54
    assert found[2].removed_lines >= 25
    assert found[3].text == rows[2][1]  # a single line is no passage
    assert all(found[i].text == text for i, text in ODD)


def test_short_passages_are_removed_whole_whatever_surrounds_them(docs):
    rows, expected = [], {}
    for i in range(30):
        passage = [" ".join(prose(1000 + 10 * i + k, 8)) for k in range(2 + i % 3)]
        for copy in range(2):
            before, after = ([" ".join(prose(2000 + 10 * i + 5 * copy + k, 8))] for k in range(2))
            rows.append((2 * i + copy, "\n".join(before + passage + after)))
            expected[2 * i + copy] = "\n".join(before + (passage if copy == 0 else []) + after)
    # Blank lines do not make a line that repeats alone a passage; a copy of a text with blank lines leaves nothing.
    rows += [(100, "alone\n\nfirst"), (101, "alone\n\nsecond"), (102, "one\n\ntwo\n\n\n"), (103, "one\n\ntwo\n\n\n"), (104, "la\nla\nla\nla")]
    expected |= dict(rows[-5:]) | {103: "", 104: "la\nla"}
    found = {r.doc_id: r.text for r in drop_repeated_passages(docs(rows)).collect()}
    assert found == expected


def test_an_exact_copy_becomes_empty_but_a_repeated_row_stays(docs):
    text = "\n".join(" ".join(prose(i, 8)) for i in range(3)) + "\nlast"
    found = drop_repeated_passages(docs([(1, text), (1, text), (2, text)], extra="_removed")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, text), (1, text), (2, "")]


def test_long_shared_passages_are_found_whole(docs):
    passage = prose(1, 90)
    rows = [(i, " ".join(prose(10 + i, 30 * i) + passage + prose(50 + i, 40))) for i in range(1, 6)]
    short = prose(2, 45)
    rows += [(20 + i, " ".join(prose(80 + i, 70) + short + prose(90 + i, 70))) for i in range(3)]
    rows += [(30, "same words " * 400), (31, " ".join(prose(99, 300) * 2))]  # repeats within one document only
    found = {r.doc_id: (r.first_word, r.n_words) for r in repeated_passages(docs(rows + ODD)).collect()}
    assert found == {i: (30 * i, 90) for i in range(1, 6)}


def test_a_passage_is_found_among_many_that_share_only_a_part_of_it(docs):
    rows, expected = [], set()
    for group in range(12):
        start, middle, end = (prose(1000 + 3 * group + k, n) for k, n in enumerate((10, 32, 10)))
        for i, passage in enumerate([start + middle + end] * 2 + [start + middle] * 20 + [middle + end] * 20):
            key = 100 * group + i
            rows.append((key, " ".join(prose(5000 + key, 30) + passage + prose(9000 + key, 30))))
            expected |= {(key, 30, 52)} if i < 2 else set()
    assert {tuple(r) for r in repeated_passages(docs(rows)).collect()} == expected


def test_copies_of_a_text_are_whole_passages(docs):
    text = " ".join(prose(3, 400))
    found = sorted(tuple(r) for r in repeated_passages(docs([(1, text), (2, text), (2, text), (None, None)])).collect())
    assert found == [(1, 0, 400), (2, 0, 400)]


def windows(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items, size):
    words, hit, found = windows(text), set(), set()
    for key, item in items:
        parts = windows(item)
        n = min(size, len(parts))
        for i in range(len(parts) - n + 1 if parts else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == parts[i : i + n]:
                    hit |= set(range(at, at + n))
                    found |= {str(key)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_benchmark_words_equal_a_search_for_every_window(docs, spark):
    items = [(i, " ".join(prose(i, 10 + i, 300))) for i in range(12)]
    items += [(20, "Élan vital"), (21, None), (22, ""), (23, items[0][1]), (None, items[5][1])]
    rows = [(i, " ".join(prose(50 + i, 60, 300)) + "; " + items[i][1].upper() + "! " + " ".join(prose(70 + i, 9 * i))) for i in range(12)]
    rows += [(30, "ÉLAN vital"), (31, "Élan VITAL " * 3), *ODD]
    bench = spark.createDataFrame(items, "item_id long, text string")
    table = docs(rows, extra="word")
    found = benchmark_overlap(table, bench).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        n_words, n_hit, ids = overlap(texts[r.doc_id], items, 13)
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (n_words, n_hit, ids, n_hit > 0 and 20 * n_hit >= n_words)
    clean = drop_contaminated(table, bench)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in found if not r.contaminated}


@pytest.mark.parametrize("operator", [jaccard_components, drop_repeated_passages, repeated_passages])
def test_an_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs([])).collect() == []


def test_an_empty_benchmark_hits_nothing(docs, spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(docs([]), empty).collect() == []
    assert [r.n_hit for r in benchmark_overlap(docs([(1, "a b")]), empty).collect()] == [0]
