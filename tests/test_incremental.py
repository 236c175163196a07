"""Incremental tables: merges that can be re-applied, id-keyed updates, exactly-once appends."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shopflow.plans import incremental as inc
from shopflow.sources import runs
from shopflow.streaming.sinks import KeyedBatchSink

T = dt.datetime(2026, 5, 1)
EVENTS = "id long, placed_order_id long, status_catalog_id long, status_time timestamp_ntz"


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def test_status_merge_is_idempotent_and_keeps_latest(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "state")
    b1 = _events(spark, [(1, 10, 1, T), (2, 10, 2, T + dt.timedelta(hours=1)), (2, 10, 2, T + dt.timedelta(hours=1))])
    b2 = _events(spark, [(3, 10, 3, T + dt.timedelta(days=1)), (4, 11, 1, T)])
    for batch in (b1, b2, b2, b1):
        inc.merge_status_events(spark, folder, batch)
    state = inc.read_version(spark, folder)
    catalog = spark.createDataFrame([(1, "order placed"), (2, "order confirmed"), (3, "in transit")], "id long, status_name string")
    got = {r["placed_order_id"]: (r["status_catalog_id"], r["status_name"], r["events"])
           for r in inc.current_status_view(state, catalog).collect()}
    assert got == {10: (3, "in transit", 3), 11: (1, "order placed", 1)}


def test_merge_by_id_updates_and_inserts_only_complete_rows(spark):
    base = spark.createDataFrame(
        [(1, T, None, None, 100), (2, T, None, None, 200)],
        "id long, planned timestamp_ntz, actual timestamp_ntz, notes string, placed_order_id long",
    )
    updates = spark.createDataFrame(
        [(1, T + dt.timedelta(hours=3), "ok", None, None), (1, T + dt.timedelta(hours=3), "ok", None, None),
         (3, T, "new", T, 300), (4, T, "no order", None, None)],
        "id long, actual timestamp_ntz, notes string, planned timestamp_ntz, placed_order_id long",
    )
    once = inc.merge_by_id(base, updates, ["actual", "notes"], ["planned", "placed_order_id"])
    twice = inc.merge_by_id(once, updates, ["actual", "notes"], ["planned", "placed_order_id"])
    rows = {r["id"]: (r["actual"], r["notes"], r["placed_order_id"]) for r in twice.collect()}
    assert rows == {
        1: (T + dt.timedelta(hours=3), "ok", 100),
        2: (None, None, 200),
        3: (T, "new", 300),
    }
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_a_merge_rewrites_only_the_parts_it_touches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(inc, "IDS_PER_PART", 10)
    first = inc.merge_status_events(spark, scratch_dir, _events(spark, [(i, i, 1, T) for i in range(40)]))
    second = inc.merge_status_events(spark, scratch_dir, _events(spark, [(90, 12, 2, T), (91, 55, 1, T)]))
    assert inc.read_version(spark, scratch_dir).count() == 41
    written = {part: paths[0].startswith(second) for part, paths in runs.table_parts(spark, scratch_dir).items()}
    assert written == {"columns": False, "0": False, "1": True, "2": False, "3": False, "5": True}
    assert len(os.listdir(first)) == 3  # the earlier version stays
    inc.merge_status_events(spark, scratch_dir, _events(spark, []))
    assert inc.read_version(spark, scratch_dir).count() == 41


def test_sink_reads_from_its_newest_snapshot(spark, scratch_dir):
    sink = KeyedBatchSink(scratch_dir, ["k"], snapshot_every=2)
    for i in (0, 1, 2, 1):  # the replayed batch changes nothing
        sink(spark.createDataFrame([(i, "new"), (9, f"from {i}")], "k int, v string"), i)
    assert sorted(map(tuple, sink.read(spark).collect())) == [(0, "new"), (1, "new"), (2, "new"), (9, "from 2")]
    read = {path.split("/")[-2].rsplit("-", 1)[0] for path in sink.read(spark).inputFiles()}
    assert read == {"snapshot-000000000001", "batch-000000000002"}


def test_order_facts_append_exactly_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "facts")
    orders = spark.createDataFrame(
        [(i, 100 + i, 1, T) for i in range(1, 7)],
        "id long, customer_id long, delivery_city_id long, time_placed timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(10 * i + j, i, 5, 1, 2) for i in range(1, 8) for j in range(2)],
        "id long, placed_order_id long, item_id long, quantity int, price int",
    ).select("id", "placed_order_id", "item_id", F.col("quantity").cast("decimal(10,3)"), F.col("price").cast("decimal(10,2)"))
    assert inc.append_order_facts(spark, folder, orders, lines, 3) == 3
    assert inc.append_order_facts(spark, folder, orders, lines, 3) == 3  # rerun: nothing new
    assert inc.append_order_facts(spark, folder, orders, lines) == 6
    facts = inc.read_order_facts(spark, folder)
    assert facts.count() == 12  # order 7's lines have no order and are never added
    assert facts.select("order_item_id").distinct().count() == 12
    assert inc.last_processed_order(spark, folder) == 6
