"""Operators against brute-force statements of what they compute.

Inputs are small rows built here, with deliberately odd rows: NULLs, exact
repeats and one group much larger than the rest.
"""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from carestar.functions.parsing import packed_id, unpacked_id
from carestar.operators import components
from carestar.operators.components import connected_components
from carestar.operators.copies import number_copies, numbered_from, with_placed_row_keys, with_row_keys
from carestar.operators.ordering import first_row_per_key, last_row_per_key
from carestar.operators.sequencing import late_rows, number_within_groups
from carestar.plans.identity import patient_identity_clusters
from carestar.sources.exports import with_row_order, with_row_position


def test_row_keys_stable_and_unique(spark):
    rows = [("a", "1"), ("a", "1"), ("a", "1"), ("b", None), ("b", None), ("b", ""), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    first = with_row_keys(df, "k").collect()
    shuffled = spark.createDataFrame(list(reversed(rows)), "x string, y string").repartition(3)
    second = with_row_keys(shuffled, "k").collect()
    assert len(first) == len(rows)
    assert len({r.k for r in first}) == len(rows)
    assert sorted(map(repr, first)) == sorted(map(repr, second))


def test_number_copies_hot_group_in_chunks(spark):
    rows = [("hot",)] * 23 + [("cold",)] * 2
    df = spark.createDataFrame(rows, "x string")
    got = number_copies(df, ["x"], chunk=4).collect()
    hot = sorted(r.occurrence for r in got if r.x == "hot")
    cold = sorted(r.occurrence for r in got if r.x == "cold")
    assert hot == list(range(1, 24)) and cold == [1, 2]


def test_first_and_last_row_per_key(spark):
    rows = [("k1", "a", "f1", 2), ("k1", "b", "f1", 1), ("k1", "c", "f0", 9), (None, "z", "f0", 0),
            ("k2", "d", "f2", 0)]
    df = spark.createDataFrame(rows, "id string, v string, _row_file string, _row_index long")
    first = {r.id: r.v for r in first_row_per_key(df, "id").collect()}
    last = {r.id: r.v for r in last_row_per_key(df, "id").collect()}
    assert first == {"k1": "c", "k2": "d"}
    assert last == {"k1": "a", "k2": "d"}


def test_number_within_groups_matches_sort(spark):
    random.seed(7)
    rows = [("hot", random.randint(0, 50), random.choice("abc")) for _ in range(400)]
    rows += [(f"g{i % 7}", random.randint(0, 50) if i % 5 else None, "x") for i in range(60)]
    rows += [(None, i % 9, "x") for i in range(30)]
    df = spark.createDataFrame(rows, "g string, t int, c string")
    got = number_within_groups(
        df, "g", [F.col("t").asc_nulls_last(), F.col("c").asc_nulls_last()], partitions=6
    ).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    assert len(got) == len(rows)
    for g, members in by_group.items():
        members.sort(key=lambda r: r.seq)
        assert [r.seq for r in members] == list(range(1, len(members) + 1))
        keys = [((r.t is None), r.t if r.t is not None else 0, r.c) for r in members]
        assert keys == sorted(keys)


def test_late_rows_running_maximum(spark):
    random.seed(3)
    times = [random.choice([None] + list(range(100))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(times)), "pos long, t int")
    got = {r.pos: r._prior_max for r in late_rows(df, "t", "pos", block_rows=17).collect()}
    running = None
    for pos, t in enumerate(times):
        assert got[pos] == running
        if t is not None:
            running = t if running is None else max(running, t)


def smallest_reachable(links):
    """The smallest node of each node's component, by merging sets."""
    groups = {}
    for a, b in links:
        joined = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(joined, joined))
    return {node: min(group) for node, group in groups.items()}


def test_connected_components_of_random_links(spark):
    random.seed(5)
    links = [(f"n{random.randint(0, 99):02d}", f"n{random.randint(0, 99):02d}") for _ in range(70)]
    links += [("n00", f"n{i:02d}") for i in range(80, 99)]
    frame = spark.createDataFrame([*links, ("n01", None), (None, None)], "one string, other string")
    rows = connected_components(frame, "one", "other").collect()
    assert {r.node: r.component for r in rows} == smallest_reachable(links)
    assert len(rows) == len({r.node for r in rows})


def test_a_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    order = list(range(300))
    random.Random(1).shuffle(order)
    written, deleted = [], []
    write, delete = components.written, components.delete
    monkeypatch.setattr(components, "written", lambda df, path: written.append(path) or write(df, path))
    monkeypatch.setattr(components, "delete", lambda session, path: deleted.append(path) or delete(session, path))
    rows = connected_components(
        spark.createDataFrame(list(zip(order, order[1:])), "one long, other long"), "one", "other"
    ).collect()
    assert {r.node: r.component for r in rows} == dict.fromkeys(range(300), 0)
    assert len(written) < 15
    assert deleted == written[:-1] and not any(os.path.exists(p) for p in deleted)


def test_identity_clusters_ignore_white_space(spark):
    # Invented records: two share a number but for a tab, two a licence but for a line break.
    rows = [("a", "1\t", None, None), ("b", " 1", "L", ""), ("c", None, "L\r\n", ""), ("d", "2", " ", "\t"), (None, "2", None, None)]
    patients = spark.createDataFrame(rows, "id string, ssn string, drivers string, passport string")
    got = {tuple(r) for r in patient_identity_clusters(patients).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)}


def test_placed_row_keys_equal_counted_ones_and_move_rows_once(spark):
    # made-up rows: repeats, NULL next to an empty text
    df = spark.createDataFrame([("a", "1")] * 5 + [("b", None), ("b", ""), ("b", "")], "x string, y string")
    placed = with_placed_row_keys(df, "k", 3)
    assert sorted(map(repr, placed.select("k", "x", "y").collect())) == sorted(map(repr, with_row_keys(df, "k").select("k", "x", "y").collect()))
    stored = placed.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in stored


def test_further_copies_take_one_more_count_of_the_moved_rows(spark):
    # made-up rows: one repeated, one with NULL
    df = spark.createDataFrame([("a", "1")] * 3 + [("b", None)], "x string, y string")
    plan = with_placed_row_keys(df, "k", 3)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2


def test_further_copies_of_hot_rows_are_made_in_chunks(spark):
    counted = spark.createDataFrame([("hot", 23), ("full", 5), ("twice", 2), ("once", 1), (None, 3)], "x string, _copies long")
    got = numbered_from(counted, ["x"], 2, chunk=4, partitions=3).collect()
    expected = [(x, n) for x, copies in (("hot", 23), ("full", 5), ("twice", 2), (None, 3)) for n in range(2, copies + 1)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_moved_ids_take_half_the_room_and_come_back_unchanged(spark):
    # Made-up ids: UUIDs, and texts that only look like one.
    uuid = "0123abcd-0000-4000-8000-00000000000f"
    ids = [(i,) for i in (uuid, uuid.upper(), uuid + "\n", uuid[:-1], uuid.replace("-", ""), "", " ", "é" * 17, None)]
    packed = spark.createDataFrame(ids * 2, "id string").select("id", packed_id("id").alias("packed"))
    assert packed.where(~F.col("id").eqNullSafe(unpacked_id("packed"))).count() == 0
    assert packed.where(F.col("id") == uuid).agg(F.max(F.length("packed"))).first()[0] == 17
    df = packed.select("id", F.lit("x").alias("text"))
    placed = with_placed_row_keys(df, "k", 3, ids=["id"])
    assert sorted(placed.collect(), key=str) == sorted(with_row_keys(df, "k").select(placed.columns).collect(), key=str)
    assert "ENSURE_REQUIREMENTS" not in placed.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()


def test_row_positions_never_move_rows_by_file(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(40).repartition(4).write.parquet(path)
    rows = with_row_position(with_row_order(spark.read.parquet(path)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.row_position for r in rows.collect()) == list(range(40))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
