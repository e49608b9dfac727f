"""Checks for jobs without exact SQL: linked groups against a union-find, sketches against exact counts."""

from __future__ import annotations

import duckdb
import pytest

from ambientlens.catalog import job
from ambientlens.operators.graph import connected_components
from conftest import sf_dir


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in pairs:
        find(node)
        if link in by_link:
            a, b = find(node), find(by_link[link])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_link[link] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g if len(g) >= 2}


def test_connected_components_small_graph(spark):
    # a chain 1-2-3 through links a, b; a pair 7-9 through c; 5 alone
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (9, "c"), (7, "c"), (5, "d")], "encounter_id long, link string")
    got = {r["encounter_id"]: r["component"] for r in connected_components(edges, link="link").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 9: 7, 5: 5}


def test_connected_components_long_chain(spark):
    # a chain of 256 nodes with the smallest id in the middle, plus a second
    # chain in reverse order
    order = list(range(300, 428)) + [1] + list(range(428, 555))
    pairs = [(n, f"x{i}") for i, n in enumerate(order)] + [(n, f"x{i + 1}") for i, n in enumerate(order[:-1])]
    pairs += [(n, f"y{i}") for i, n in enumerate(range(2000, 1800, -1))]
    pairs += [(n, f"y{i + 1}") for i, n in enumerate(range(2000, 1801, -1))]
    edges = spark.createDataFrame(pairs, "encounter_id long, link string")
    got = {r["encounter_id"]: r["component"] for r in connected_components(edges, link="link").collect()}
    expected = {n: (m, size)[0] for n, (m, size) in union_find_groups(pairs).items()}
    assert got == expected
    assert set(got.values()) == {1, 1801}


@pytest.mark.parametrize("location", ["sf0.01", "odd"])
def test_session_linked_groups_match_union_find(spark, location):
    folder = sf_dir(location)
    pairs = duckdb.sql(
        f"""SELECT encounter_id, s FROM (
              SELECT encounter_id, unnest(ambient_session_ids) AS s FROM '{folder}/notes.parquet'
              WHERE encounter_id IS NOT NULL) WHERE s IS NOT NULL AND s <> ''"""
    ).fetchall()
    expected = union_find_groups(pairs)
    got = {r["encounter_id"]: (r["group_id"], r["group_size"]) for r in job("session_linked_encounter_groups")(spark, folder).collect()}
    assert got == expected


def within(estimate, exact):
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_by_day(spark):
    folder = sf_dir("sf0.01")
    exact = dict(
        (r[0], (r[1], r[2]))
        for r in duckdb.sql(
            f"""WITH e AS (SELECT DISTINCT encounter_id, contact_date FROM '{folder}/encounters.parquet'
                           WHERE encounter_id IS NOT NULL)
                SELECT x.contact_date, x.n, coalesce(a.n, 0) FROM
                  (SELECT contact_date, count(DISTINCT encounter_id) AS n FROM '{folder}/encounters.parquet' GROUP BY 1) x
                LEFT JOIN (SELECT e.contact_date, count(DISTINCT n.author_user_id) AS n
                           FROM e JOIN '{folder}/notes.parquet' n ON n.encounter_id = e.encounter_id GROUP BY 1) a
                  ON a.contact_date = x.contact_date"""
        ).fetchall()
    )
    got = {r["contact_date"]: (r["encounters"], r["authors"]) for r in job("approx_distinct_encounters_by_day")(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (enc, auth) in got.items():
        assert within(enc, exact[day][0]) and within(auth, exact[day][1]), day


def test_approx_sessions_per_provider(spark):
    folder = sf_dir("sf0.01")
    exact = {
        (r[0], r[1]): r[2]
        for r in duckdb.sql(
            f"""SELECT p.provider_id, date_trunc('month', n.created_time)::DATE, count(DISTINCT n.s)
                FROM (SELECT author_user_id, created_time, unnest(ambient_session_ids) AS s FROM '{folder}/notes.parquet') n
                JOIN '{folder}/providers.parquet' p ON p.user_id = n.author_user_id
                WHERE n.s IS NOT NULL AND n.s <> '' GROUP BY 1, 2"""
        ).fetchall()
    }
    got = {(r["provider_id"], r["month"]): r["sessions"] for r in job("approx_sessions_per_provider")(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


def test_closure_percentiles_within_rank_error(spark):
    folder = sf_dir("sf0.01")
    audit = job("encounter_detection_audit")(spark, folder).where("closure_hours IS NOT NULL")
    groups = {}
    for r in audit.select("department_name", "ambient_flag", "closure_hours").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = job("closure_hours_percentiles_approx")(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["department_name"], r["ambient_flag"])])
        n = len(values)
        assert r["encounters"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 1), (r, q)
