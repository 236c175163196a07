"""Status-history analytics: current and past status of each order, the funnel, stage
durations, sequence anomalies, and orders still waiting for confirmation.

The status history is append-only: an order's state is the latest of its events.  "Latest"
is the greatest status_time, ties to the greater status id and then the greater event id; it
is computed as a max over a struct per order, which Spark aggregates partially on each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.functions.timecols import MICROS_PER_HOUR, micros_between, ts_literal
from shopflow.operators.order_facts import status_ids_named
from shopflow.session import checkpoint_dir
from shopflow.sources.runs import new_run_folder
from shopflow.sources.tables import ShopTables, one_per_id, table_job

AS_OF = dt.datetime(2026, 12, 1)
PAST_POINT = dt.datetime(2026, 9, 1)


def _latest(events: DataFrame) -> DataFrame:
    """Per order: the latest event (by time, status id, event id) and the distinct events."""
    return events.groupBy("placed_order_id").agg(
        F.max(F.struct("status_time", "status_catalog_id", "id")).alias("_last"),
        F.count(F.lit(1)).alias("events"),
    )


def current_order_status(t: ShopTables) -> DataFrame:
    """Every order's latest status from its history; orders without events get NULL status
    and 0 events; events of unknown orders are ignored."""
    latest = _latest(t["order_status"])
    orders = t["placed_order"].select(F.col("id").alias("placed_order_id"))
    catalog = t["status_catalog"].select(
        F.col("id").alias("status_catalog_id"), "status_name"
    )
    j = orders.join(latest, "placed_order_id", "left").select(
        "placed_order_id",
        F.col("_last.status_catalog_id").alias("status_catalog_id"),
        F.col("_last.status_time").alias("status_time"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )
    return j.join(catalog, "status_catalog_id", "left").select(
        "placed_order_id", "status_catalog_id", "status_name", "status_time", "events"
    )


def order_funnel_counts(t: ShopTables) -> DataFrame:
    """Per catalog status: how many existing orders ever reached it, its distinct events, and
    the share of all orders."""
    orders = t["placed_order"].select(F.col("id").alias("placed_order_id"))
    events = t["order_status"].select("id", "placed_order_id", "status_catalog_id").join(
        orders, "placed_order_id", "left_semi"
    )
    # Distinct (status, order) pairs first; counting them needs no count-distinct.
    pairs = events.groupBy("status_catalog_id", "placed_order_id").agg(
        F.count(F.lit(1)).alias("_events")
    )
    per_status = pairs.groupBy("status_catalog_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_events").alias("events")
    )
    # The order count is one row; it joins every catalog row on a constant key.
    total = orders.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    catalog = t["status_catalog"].select(F.col("id").alias("status_catalog_id"), "status_name")
    j = (
        catalog.join(per_status, "status_catalog_id", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
    )
    return j.select(
        "status_catalog_id",
        "status_name",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.try_divide(F.coalesce("orders", F.lit(0)).cast("double"), F.col("_total").cast("double")).alias(
            "share"
        ),
    )


def stage_durations(t: ShopTables) -> DataFrame:
    """Per order with events: microseconds from placed to confirmed, confirmed to in transit
    and in transit to delivered, from the earliest event of each status; negatives kept."""
    # Earliest times are the same with or without copies of a row, so the stored rows are
    # aggregated directly, without a shuffle to remove copies first.
    ev = t.raw("order_status")
    firsts = ev.groupBy("placed_order_id").agg(
        *[
            F.min(F.when(F.col("status_catalog_id") == s, F.col("status_time"))).alias(f"t{s}")
            for s in (1, 2, 3, 4)
        ]
    )
    return firsts.select(
        "placed_order_id",
        micros_between("t1", "t2").alias("to_confirm_us"),
        micros_between("t2", "t3").alias("to_transit_us"),
        micros_between("t3", "t4").alias("to_deliver_us"),
    )


def status_timeline_anomalies(t: ShopTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per (order, anomaly): no_placed, placed_mismatch, out_of_order, repeat_confirm,
    unknown_status, future, orphan; ``events`` is the order's number of distinct events."""
    ev = t["order_status"].select("id", "placed_order_id", "status_catalog_id", "status_time")
    catalog = t["status_catalog"].select(F.col("id").alias("status_catalog_id"), F.lit(True).alias("_known"))
    ev = ev.join(catalog, "status_catalog_id", "left")
    # Earliest time per (order, status); an order has only a handful of statuses, so the
    # window below works on tiny partitions.
    per_status = ev.groupBy("placed_order_id", "status_catalog_id").agg(
        F.min("status_time").alias("first_time"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("_known").isNull().cast("int")).alias("unknown"),
        F.max((F.col("status_time") > ts_literal(as_of)).cast("int")).alias("future"),
    )
    below = Window.partitionBy("placed_order_id").orderBy("status_catalog_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_status = per_status.withColumn(
        "out_of_order",
        (
            (F.col("status_catalog_id") > 1)
            & (F.col("first_time") < F.max("first_time").over(below))
        ).cast("int"),
    )
    per_order = per_status.groupBy("placed_order_id").agg(
        F.sum("n").alias("events"),
        F.min(F.when(F.col("status_catalog_id") == schema.PLACED, F.col("first_time"))).alias("t1"),
        F.max(F.when(F.col("status_catalog_id") == schema.CONFIRMED, F.col("n"))).alias("n2"),
        F.max("unknown").alias("unknown"),
        F.max("future").alias("future"),
        F.max("out_of_order").alias("out_of_order"),
    )
    orders = t["placed_order"].select(
        F.col("id").alias("placed_order_id"), "time_placed", F.lit(True).alias("_exists")
    )
    j = orders.join(per_order, "placed_order_id", "full_outer")
    flags = F.array_compact(
        F.array(
            F.when(F.col("t1").isNull(), F.lit("no_placed")),
            F.when(
                F.col("t1").isNotNull()
                & F.col("_exists").isNotNull()
                & (F.col("t1") != F.col("time_placed")),
                F.lit("placed_mismatch"),
            ),
            F.when(F.col("out_of_order") == 1, F.lit("out_of_order")),
            F.when(F.col("n2") >= 2, F.lit("repeat_confirm")),
            F.when(F.col("unknown") == 1, F.lit("unknown_status")),
            F.when(F.col("future") == 1, F.lit("future")),
            F.when(F.col("_exists").isNull(), F.lit("orphan")),
        )
    )
    return j.select(
        "placed_order_id",
        F.explode(flags).alias("anomaly"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )


def unconfirmed_order_backlog(t: ShopTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders placed more than five hours before ``as_of`` with no confirmation at or before
    it: age in whole hours and the status of the latest event up to ``as_of``."""
    clock = ts_literal(as_of)
    # Existence and latest event do not change with copies: stored rows are used as they are.
    ev = t.raw("order_status").where(F.col("status_time") <= clock)
    confirmed = ev.join(
        status_ids_named(t["status_catalog"], schema.CONFIRMED_NAME), "status_catalog_id", "left_semi"
    ).select("placed_order_id")
    last = ev.groupBy("placed_order_id").agg(
        F.max(F.struct("status_time", "status_catalog_id")).alias("_last")
    )
    orders = t["placed_order"].select(
        F.col("id").alias("placed_order_id"), "customer_id", "time_placed"
    )
    old = orders.where(F.col("time_placed") < F.timestamp_add("HOUR", F.lit(-5), clock))
    waiting = old.join(confirmed, "placed_order_id", "left_anti")
    j = waiting.join(last, "placed_order_id", "left")
    age_us = micros_between("time_placed", clock)
    return j.select(
        "placed_order_id",
        "customer_id",
        "time_placed",
        F.floor(age_us / F.lit(MICROS_PER_HOUR)).cast("long").alias("age_hours"),
        F.col("_last.status_catalog_id").alias("last_status_id"),
    )


def order_status_as_of(t: ShopTables, at: dt.datetime = PAST_POINT) -> DataFrame:
    """The status every order placed by ``at`` had at that moment (NULL if none yet)."""
    clock = ts_literal(at)
    # The latest event does not change with copies: stored rows are used as they are.
    latest = t.raw("order_status").where(F.col("status_time") <= clock).groupBy(
        "placed_order_id"
    ).agg(F.max(F.struct("status_time", "status_catalog_id", "id")).alias("_last"))
    orders = t["placed_order"].where(F.col("time_placed") <= clock).select(
        F.col("id").alias("placed_order_id")
    )
    return orders.join(latest, "placed_order_id", "left").select(
        "placed_order_id",
        F.col("_last.status_catalog_id").alias("status_catalog_id"),
        F.col("_last.status_time").alias("status_time"),
    )


def dedupe_status_events(t: ShopTables) -> DataFrame:
    """One row per status event id with its values and the number of stored copies."""
    raw = t.raw("order_status")
    return raw.groupBy("id").agg(
        F.any_value("placed_order_id").alias("placed_order_id"),
        F.any_value("status_catalog_id").alias("status_catalog_id"),
        F.any_value("status_time").alias("status_time"),
        F.any_value("details").alias("details"),
        F.count(F.lit(1)).alias("copies"),
    )


def write_deduplicated_status(df: DataFrame, path: str) -> None:
    """Write the deduplicated history (without the copy count) as Parquet, replacing ``path``."""
    df.drop("copies").write.mode("overwrite").parquet(path)


def repair_repeated_placements(order_status: DataFrame) -> DataFrame:
    """The history with one row per event id, in which no order is placed twice and never confirmed.

    Where an order has several placements and no confirmation, the earliest placement stays (ties: the
    lowest id) and the others become confirmations, marked ``repaired``.  Repairing the result again
    changes nothing."""
    events = one_per_id(order_status.select("id", "placed_order_id", "status_catalog_id", "status_time", "details"))
    placed = F.col("status_catalog_id") == schema.PLACED
    affected = (
        events.groupBy("placed_order_id")
        .agg(
            F.count_if(placed).alias("placements"),
            F.count_if(F.col("status_catalog_id") == schema.CONFIRMED).alias("confirmations"),
            F.min(F.when(placed, F.struct("status_time", "id"))).alias("first"),
        )
        .where("placements > 1 AND confirmations = 0")
        .select("placed_order_id", F.col("first.id").alias("first_id"))
    )
    repaired = F.coalesce(placed & (F.col("id") != F.col("first_id")), F.lit(False))
    return events.join(affected, "placed_order_id", "left").select(
        "id",
        "placed_order_id",
        F.when(repaired, F.lit(schema.CONFIRMED).cast("long")).otherwise(F.col("status_catalog_id")).alias("status_catalog_id"),
        "status_time",
        "details",
        repaired.alias("repaired"),
    )


_job = table_job


current_order_status_job = _job(current_order_status)
order_funnel_counts_job = _job(order_funnel_counts)
stage_durations_job = _job(stage_durations)
status_timeline_anomalies_job = _job(status_timeline_anomalies)
unconfirmed_order_backlog_job = _job(unconfirmed_order_backlog)
order_status_as_of_job = _job(order_status_as_of)


def dedupe_status_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history without copies into a new folder on the shared storage; return it with
    the number of copies each row had."""
    kept = dedupe_status_events(ShopTables(spark, folder))
    write_deduplicated_status(kept, f"{new_run_folder(checkpoint_dir(spark) + '/status')}/order_status.parquet")
    return kept


def repair_repeated_placements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired history into a new folder on the shared storage; return it with the mark of
    the rows that changed."""
    path = f"{new_run_folder(checkpoint_dir(spark) + '/repaired-status')}/order_status.parquet"
    repair_repeated_placements(ShopTables(spark, folder).raw("order_status")).write.parquet(path)
    return spark.read.parquet(path)


# The same answers stated in SQL (DuckDB dialect) over the business tables registered as views
# under their names; tests compare each job with its statement.

CURRENT_ORDER_STATUS_SQL = """
WITH os AS (SELECT DISTINCT * FROM order_status),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY placed_order_id
                              ORDER BY status_time DESC, status_catalog_id DESC, id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY placed_order_id) AS events
    FROM os)
SELECT p.id AS placed_order_id, r.status_catalog_id, s.status_name, r.status_time,
       CAST(COALESCE(r.events, 0) AS BIGINT) AS events
FROM placed_order p
LEFT JOIN ranked r ON r.placed_order_id = p.id AND r.rn = 1
LEFT JOIN status_catalog s ON s.id = r.status_catalog_id
"""

ORDER_FUNNEL_COUNTS_SQL = """
WITH os AS (SELECT DISTINCT * FROM order_status),
e AS (SELECT * FROM os WHERE placed_order_id IN (SELECT id FROM placed_order))
SELECT s.id AS status_catalog_id, s.status_name,
       CAST(COUNT(DISTINCT e.placed_order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT e.id) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT e.placed_order_id) AS DOUBLE)
           / CAST((SELECT COUNT(*) FROM placed_order) AS DOUBLE) AS share
FROM status_catalog s LEFT JOIN e ON e.status_catalog_id = s.id
GROUP BY s.id, s.status_name
"""

STAGE_DURATIONS_SQL = """
WITH os AS (SELECT DISTINCT * FROM order_status),
f AS (
    SELECT placed_order_id,
           MIN(CASE WHEN status_catalog_id = 1 THEN status_time END) AS t1,
           MIN(CASE WHEN status_catalog_id = 2 THEN status_time END) AS t2,
           MIN(CASE WHEN status_catalog_id = 3 THEN status_time END) AS t3,
           MIN(CASE WHEN status_catalog_id = 4 THEN status_time END) AS t4
    FROM os GROUP BY placed_order_id)
SELECT placed_order_id,
       epoch_us(t2) - epoch_us(t1) AS to_confirm_us,
       epoch_us(t3) - epoch_us(t2) AS to_transit_us,
       epoch_us(t4) - epoch_us(t3) AS to_deliver_us
FROM f
"""

STATUS_TIMELINE_ANOMALIES_SQL = """
WITH os AS (SELECT DISTINCT * FROM order_status),
ids AS (SELECT placed_order_id AS oid FROM os UNION SELECT id FROM placed_order),
ev AS (
    SELECT ids.oid, COUNT(os.id) AS events
    FROM ids LEFT JOIN os ON os.placed_order_id = ids.oid GROUP BY ids.oid),
firsts AS (
    SELECT placed_order_id, status_catalog_id, MIN(status_time) AS ft
    FROM os GROUP BY placed_order_id, status_catalog_id),
a AS (
    SELECT oid, 'no_placed' AS anomaly FROM ids
    WHERE oid NOT IN (SELECT placed_order_id FROM os WHERE status_catalog_id = 1)
    UNION ALL
    SELECT p.id, 'placed_mismatch' FROM placed_order p
    JOIN firsts f ON f.placed_order_id = p.id AND f.status_catalog_id = 1
    WHERE f.ft <> p.time_placed
    UNION ALL
    SELECT DISTINCT e.placed_order_id, 'out_of_order' FROM os e
    JOIN firsts f ON f.placed_order_id = e.placed_order_id
                 AND f.status_catalog_id < e.status_catalog_id
    WHERE e.status_catalog_id > 1 AND e.status_time < f.ft
    UNION ALL
    SELECT placed_order_id, 'repeat_confirm' FROM os WHERE status_catalog_id = 2
    GROUP BY placed_order_id HAVING COUNT(DISTINCT id) >= 2
    UNION ALL
    SELECT DISTINCT placed_order_id, 'unknown_status' FROM os
    WHERE status_catalog_id NOT IN (SELECT id FROM status_catalog)
    UNION ALL
    SELECT DISTINCT placed_order_id, 'future' FROM os
    WHERE status_time > TIMESTAMP '2026-12-01 00:00:00'
    UNION ALL
    SELECT DISTINCT placed_order_id, 'orphan' FROM os
    WHERE placed_order_id NOT IN (SELECT id FROM placed_order))
SELECT a.oid AS placed_order_id, a.anomaly, CAST(ev.events AS BIGINT) AS events
FROM a JOIN ev ON ev.oid = a.oid
"""

UNCONFIRMED_ORDER_BACKLOG_SQL = """
WITH os AS (
    SELECT DISTINCT * FROM order_status WHERE status_time <= TIMESTAMP '2026-12-01 00:00:00'),
last AS (
    SELECT placed_order_id, status_catalog_id,
           row_number() OVER (PARTITION BY placed_order_id
                              ORDER BY status_time DESC, status_catalog_id DESC) AS rn
    FROM os)
SELECT p.id AS placed_order_id, p.customer_id, p.time_placed,
       CAST((epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(p.time_placed)) // 3600000000
            AS BIGINT) AS age_hours,
       l.status_catalog_id AS last_status_id
FROM placed_order p
LEFT JOIN last l ON l.placed_order_id = p.id AND l.rn = 1
WHERE p.time_placed < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 5 HOUR
  AND NOT EXISTS (
    SELECT 1 FROM os JOIN status_catalog s ON s.id = os.status_catalog_id
    WHERE s.status_name = 'order confirmed' AND os.placed_order_id = p.id)
"""

ORDER_STATUS_AS_OF_SQL = """
WITH os AS (
    SELECT DISTINCT * FROM order_status WHERE status_time <= TIMESTAMP '2026-09-01 00:00:00'),
r AS (
    SELECT *, row_number() OVER (PARTITION BY placed_order_id
                                 ORDER BY status_time DESC, status_catalog_id DESC, id DESC) AS rn
    FROM os)
SELECT p.id AS placed_order_id, r.status_catalog_id, r.status_time
FROM placed_order p LEFT JOIN r ON r.placed_order_id = p.id AND r.rn = 1
WHERE p.time_placed <= TIMESTAMP '2026-09-01 00:00:00'
"""

DEDUPE_STATUS_EVENTS_SQL = """
SELECT id, any_value(placed_order_id) AS placed_order_id,
       any_value(status_catalog_id) AS status_catalog_id,
       any_value(status_time) AS status_time, any_value(details) AS details,
       COUNT(*) AS copies
FROM order_status GROUP BY id
"""

REPEATED_PLACEMENTS_SQL = """
WITH os AS (SELECT DISTINCT * FROM order_status),
n AS (
    SELECT *, COUNT(*) FILTER (status_catalog_id = 1) OVER o AS placements,
           COUNT(*) FILTER (status_catalog_id = 2) OVER o AS confirmations,
           row_number() OVER (PARTITION BY placed_order_id, status_catalog_id ORDER BY status_time, id) AS place
    FROM os WINDOW o AS (PARTITION BY placed_order_id)),
r AS (SELECT *, status_catalog_id = 1 AND placements > 1 AND confirmations = 0 AND place > 1 AS repaired FROM n)
SELECT id, placed_order_id, CASE WHEN repaired THEN 2 ELSE status_catalog_id END AS status_catalog_id,
       status_time, details, repaired
FROM r
"""
