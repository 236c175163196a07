"""Streaming jobs over small status files written by the test, with a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os

from shopflow.streaming import status_streams as st

T = dt.datetime(2026, 5, 1, 10)
EVENTS = "id long, placed_order_id long, status_catalog_id long, status_time timestamp_ntz, details string"


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return (
        spark.readStream.schema(EVENTS)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_current_status_survives_restart_and_late_rows(spark, scratch_dir):
    source, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "sink", "ckpt"))
    _write(spark, [(1, 7, 1, T, None), (2, 7, 2, T + dt.timedelta(hours=1), None)], source, "a")
    st.run_to_end(st.start_order_current_status(_stream(spark, source), sink, ckpt))
    # After a stop: a copy of event 2, a later event, and a row that arrives days late.
    _write(spark, [(2, 7, 2, T + dt.timedelta(hours=1), None), (3, 7, 3, T + dt.timedelta(days=1), None),
                   (4, 8, 1, T - dt.timedelta(days=3), None)], source, "b")
    st.run_to_end(st.start_order_current_status(_stream(spark, source), sink, ckpt))
    catalog = spark.createDataFrame([(1, "order placed"), (2, "order confirmed"), (3, "in transit")], "id long, status_name string")
    got = {r["placed_order_id"]: (r["status_catalog_id"], r["events"])
           for r in st.order_current_status_result(spark, sink, catalog).collect()}
    assert got == {7: (3, 3), 8: (1, 1)}


def test_hourly_counts_count_each_event_once(spark, scratch_dir):
    source, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "sink", "ckpt"))
    _write(spark, [(1, 7, 1, T, None), (1, 7, 1, T, None), (2, 8, 1, T + dt.timedelta(minutes=5), None)], source, "a")
    _write(spark, [(3, 7, 1, T + dt.timedelta(minutes=50), None), (4, 9, 2, T + dt.timedelta(hours=2), None)], source, "b")
    st.run_to_end(st.start_hourly_status_counts(_stream(spark, source), sink, ckpt))
    got = {(r["window_start"], r["status_catalog_id"]): (r["events"], r["orders"])
           for r in st.hourly_status_counts_result(spark, sink).collect()}
    assert got == {(T, 1): (3, 2), (T + dt.timedelta(hours=2), 2): (1, 1)}


def test_daily_revenue_follows_the_earliest_confirmation(spark, scratch_dir):
    source, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "sink", "ckpt"))
    _write(spark, [(1, 7, 2, T, None), (2, 8, 2, T, None), (3, 9, 1, T, None)], source, "a")
    st.run_to_end(st.start_daily_confirmed_revenue(_stream(spark, source), sink, ckpt))
    # After a stop, an earlier confirmation of order 7 arrives and moves it to the day before.
    _write(spark, [(4, 7, 2, T - dt.timedelta(days=1), None), (5, 8, 2, T + dt.timedelta(days=1), None)], source, "b")
    st.run_to_end(st.start_daily_confirmed_revenue(_stream(spark, source), sink, ckpt))
    lines = spark.sql(
        "SELECT * FROM VALUES (1L, 7L, 2.50BD), (1L, 7L, 2.50BD), (2L, 7L, 1.00BD), (3L, 9L, 5.00BD) AS t(id, placed_order_id, price)"
    )
    got = {r["day"]: (r["orders"], str(r["revenue"])) for r in st.daily_confirmed_revenue_result(spark, sink, lines).collect()}
    assert got == {T.date() - dt.timedelta(days=1): (1, "3.50"), T.date(): (1, "0.00")}
