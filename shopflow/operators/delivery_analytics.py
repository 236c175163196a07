"""Delivery analytics: lateness by city, overdue shipments, repeated attempts, employee
workload and performance, and what the boxes held against what was ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.functions.timecols import big_sum, mean_half_away, micros_between, ts_literal
from shopflow.sources.tables import ShopTables, table_job

AS_OF = dt.datetime(2026, 12, 1)


def late_delivery_rate_by_city(t: ShopTables) -> DataFrame:
    """Per delivery city: completed deliveries, late ones (actual after planned), their share
    and the mean lateness of late ones in microseconds."""
    d = t["delivery"].where(F.col("delivery_time_actual").isNotNull())
    orders = t["placed_order"].select(
        F.col("id").alias("placed_order_id"), "delivery_city_id"
    ).where(F.col("delivery_city_id").isNotNull())
    late_us = micros_between("delivery_time_planned", "delivery_time_actual")
    j = d.join(orders, "placed_order_id").select(
        "delivery_city_id",
        (F.col("delivery_time_actual") > F.col("delivery_time_planned")).alias("late"),
        late_us.alias("late_us"),
    )
    g = j.groupBy("delivery_city_id").agg(
        F.count(F.lit(1)).alias("completed"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        big_sum(F.when(F.col("late"), F.col("late_us"))).alias("_late_sum"),
    )
    return g.select(
        "delivery_city_id",
        "completed",
        "late",
        (F.col("late").cast("double") / F.col("completed").cast("double")).alias("late_share"),
        mean_half_away("_late_sum", "late").alias("mean_late_us"),
    )


def stuck_in_transit(t: ShopTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Deliveries without an actual time, planned before ``as_of``, whose order has no
    delivered event up to ``as_of``; how long they are overdue in microseconds."""
    clock = ts_literal(as_of)
    d = t["delivery"].where(
        F.col("delivery_time_actual").isNull() & (F.col("delivery_time_planned") < clock)
    )
    # Only the existence of a delivered event matters, so copies need not be removed.
    delivered = t.raw("order_status").where(
        (F.col("status_catalog_id") == schema.DELIVERED) & (F.col("status_time") <= clock)
    ).select("placed_order_id")
    j = d.join(delivered, "placed_order_id", "left_anti")
    return j.select(
        F.col("id").alias("delivery_id"),
        "placed_order_id",
        "employee_id",
        micros_between("delivery_time_planned", clock).alias("overdue_us"),
    )


def redelivery_report(t: ShopTables) -> DataFrame:
    """Orders with two or more deliveries: attempts, failed attempts (no actual time, other
    than the last planned one), first planned time, final arrival and distinct employees."""
    d = t["delivery"]
    per_order = d.groupBy("placed_order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("delivery_time_actual").isNull(), 1)).alias("_no_actual"),
        F.max(
            F.struct(
                "delivery_time_planned",
                "id",
                F.col("delivery_time_actual").isNull().alias("open"),
            )
        ).alias("_last"),
        F.min("delivery_time_planned").alias("first_planned"),
        F.max("delivery_time_actual").alias("arrived"),
        F.count_distinct("employee_id").alias("employees"),
    )
    multi = per_order.where(F.col("attempts") >= 2)
    return multi.select(
        "placed_order_id",
        "attempts",
        (F.col("_no_actual") - F.col("_last.open").cast("long")).alias("failed"),
        "first_planned",
        "arrived",
        "employees",
    )


def employee_delivery_performance(t: ShopTables) -> DataFrame:
    """Per employee: deliveries, completed and on-time deliveries, boxes packed, and the mean
    employee grade of the distinct orders of their deliveries."""
    d = t["delivery"].where(F.col("employee_id").isNotNull())
    per_emp = d.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("delivery_time_actual").alias("completed"),
        F.count(
            F.when(F.col("delivery_time_actual") <= F.col("delivery_time_planned"), 1)
        ).alias("on_time"),
    )
    boxes = t["box"].groupBy("employee_id").agg(F.count(F.lit(1)).alias("boxes"))
    orders = t["placed_order"].select(F.col("id").alias("placed_order_id"), "grade_employee")
    emp_orders = d.select("employee_id", "placed_order_id").distinct()
    grades = emp_orders.join(orders, "placed_order_id").groupBy("employee_id").agg(
        F.sum("grade_employee").alias("_gsum"), F.count("grade_employee").alias("_gn")
    )
    emps = t["employee"].select(F.col("id").alias("employee_id"))
    j = emps.join(per_emp, "employee_id", "left").join(boxes, "employee_id", "left").join(
        grades, "employee_id", "left"
    )
    zero = F.lit(0).cast("long")
    return j.select(
        "employee_id",
        F.coalesce("deliveries", zero).alias("deliveries"),
        F.coalesce("completed", zero).alias("completed"),
        F.coalesce("on_time", zero).alias("on_time"),
        F.coalesce("boxes", zero).alias("boxes"),
        F.when(F.col("_gn") > 0, F.col("_gsum").cast("double") / F.col("_gn").cast("double")).alias(
            "mean_grade"
        ),
    )


def box_load_by_employee(t: ShopTables) -> DataFrame:
    """Boxes and distinct deliveries per packing employee and day of the delivery's planned
    time."""
    deliveries = t["delivery"].select(
        F.col("id").alias("delivery_id"), F.to_date("delivery_time_planned").alias("day")
    )
    b = t["box"].select("employee_id", "delivery_id").join(deliveries, "delivery_id")
    per_delivery = b.groupBy("employee_id", "day", "delivery_id").agg(
        F.count(F.lit(1)).alias("_boxes")
    )
    return per_delivery.groupBy("employee_id", "day").agg(
        F.sum("_boxes").cast("long").alias("boxes"), F.count(F.lit(1)).alias("deliveries")
    )


def _shipped(t: ShopTables) -> DataFrame:
    """Box contents with the order they were shipped for: placed_order_id, delivery_id,
    item_id, quantity, is_replacement."""
    deliveries = t["delivery"].select(F.col("id").alias("delivery_id"), "placed_order_id")
    boxes = t["box"].select(F.col("id").alias("box_id"), "delivery_id").join(
        deliveries, "delivery_id"
    )
    contents = t["item_in_box"].select("box_id", "item_id", "quantity", "is_replacement")
    return contents.join(boxes, "box_id")


def shipment_reconciliation(t: ShopTables) -> DataFrame:
    """Per order with boxes and item: quantity ordered, packed (non-replacement contents) and
    replaced; ``ok`` when packed equals ordered times the order's deliveries with boxes, else
    ``short`` or ``over``."""
    deliveries = t["delivery"].select(F.col("id").alias("delivery_id"), "placed_order_id")
    boxed = t["box"].select("delivery_id").join(deliveries, "delivery_id")
    # Deliveries with boxes per order: distinct (order, delivery) pairs, then a count.
    boxed_deliveries = (
        boxed.groupBy("placed_order_id", "delivery_id")
        .agg(F.count(F.lit(1)).alias("_b"))
        .groupBy("placed_order_id")
        .agg(F.count(F.lit(1)).alias("n_deliveries"))
    )
    packed = _shipped(t).groupBy("placed_order_id", "item_id").agg(
        F.sum(F.when(~F.col("is_replacement"), F.col("quantity"))).alias("packed"),
        F.sum(F.when(F.col("is_replacement"), F.col("quantity"))).alias("replaced"),
    )
    ordered = t["order_item"].groupBy("placed_order_id", "item_id").agg(
        F.sum("quantity").alias("ordered")
    ).join(boxed_deliveries.select("placed_order_id"), "placed_order_id", "left_semi")
    j = ordered.join(packed, ["placed_order_id", "item_id"], "full_outer").join(
        boxed_deliveries, "placed_order_id"
    )
    zero = F.lit(0).cast("decimal(20,3)")
    o = F.coalesce(F.col("ordered"), zero).cast("decimal(20,3)")
    p = F.coalesce(F.col("packed"), zero).cast("decimal(20,3)")
    r = F.coalesce(F.col("replaced"), zero).cast("decimal(20,3)")
    need = o * F.col("n_deliveries").cast("decimal(20,0)")
    return j.select(
        "placed_order_id",
        "item_id",
        o.alias("ordered"),
        p.alias("packed"),
        r.alias("replaced"),
        F.when(p == need, "ok").when(p < need, "short").otherwise("over").alias("status"),
    )


def replacement_rate_by_item(t: ShopTables) -> DataFrame:
    """Per item held in boxes: content rows, replacement rows and their share."""
    g = t["item_in_box"].groupBy("item_id").agg(
        F.count(F.lit(1)).alias("contents"),
        F.count(F.when(F.col("is_replacement"), 1)).alias("replacements"),
    )
    return g.select(
        "item_id",
        "contents",
        "replacements",
        (F.col("replacements").cast("double") / F.col("contents").cast("double")).alias("share"),
    )


def delivery_slot_load(t: ShopTables) -> DataFrame:
    """Per delivery city and hour of the day: deliveries planned in that hour, those of them that
    were completed at any time, and deliveries that arrived in that hour.  Deliveries without a
    known order or city form a group with city NULL."""
    orders = t["placed_order"].select(F.col("id").alias("placed_order_id"), "delivery_city_id")
    arrived = F.col("delivery_time_actual").isNotNull()
    slots = F.array(
        F.struct(F.hour("delivery_time_planned").alias("hour"), F.lit(1).alias("planned"), arrived.cast("int").alias("completed"), F.lit(0).alias("arrived")),
        F.struct(F.hour("delivery_time_actual").alias("hour"), F.lit(0).alias("planned"), F.lit(0).alias("completed"), F.lit(1).alias("arrived")),
    )
    return (
        t["delivery"].join(orders, "placed_order_id", "left")
        .select("delivery_city_id", F.inline(slots))
        .where(F.col("hour").isNotNull())
        .groupBy("delivery_city_id", "hour")
        .agg(*[F.sum(c).alias(c) for c in ("planned", "completed", "arrived")])
    )


_job = table_job


late_delivery_rate_by_city_job = _job(late_delivery_rate_by_city)
stuck_in_transit_job = _job(stuck_in_transit)
redelivery_report_job = _job(redelivery_report)
employee_delivery_performance_job = _job(employee_delivery_performance)
box_load_by_employee_job = _job(box_load_by_employee)
shipment_reconciliation_job = _job(shipment_reconciliation)
replacement_rate_by_item_job = _job(replacement_rate_by_item)
delivery_slot_load_job = _job(delivery_slot_load)


# The same answers stated in SQL (DuckDB dialect) over the business tables registered as views
# under their names; tests compare each job with its statement.

LATE_DELIVERY_RATE_BY_CITY_SQL = """
WITH c AS (
    SELECT p.delivery_city_id, d.delivery_time_actual > d.delivery_time_planned AS late,
           epoch_us(d.delivery_time_actual) - epoch_us(d.delivery_time_planned) AS late_us
    FROM delivery d JOIN placed_order p ON p.id = d.placed_order_id
    WHERE d.delivery_time_actual IS NOT NULL AND p.delivery_city_id IS NOT NULL),
g AS (
    SELECT delivery_city_id, COUNT(*) AS completed,
           COUNT(CASE WHEN late THEN 1 END) AS late,
           SUM(CASE WHEN late THEN late_us END) AS s
    FROM c GROUP BY delivery_city_id)
SELECT delivery_city_id, completed, late,
       CAST(late AS DOUBLE) / CAST(completed AS DOUBLE) AS late_share,
       CAST(CASE WHEN late > 0 THEN CASE WHEN s >= 0 THEN (2 * s + late) // (2 * late)
                                         ELSE -((-2 * s + late) // (2 * late)) END END AS BIGINT)
           AS mean_late_us
FROM g
"""

STUCK_IN_TRANSIT_SQL = """
SELECT d.id AS delivery_id, d.placed_order_id, d.employee_id,
       epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(d.delivery_time_planned) AS overdue_us
FROM delivery d
WHERE d.delivery_time_actual IS NULL
  AND d.delivery_time_planned < TIMESTAMP '2026-12-01 00:00:00'
  AND NOT EXISTS (
    SELECT 1 FROM order_status os
    WHERE os.placed_order_id = d.placed_order_id AND os.status_catalog_id = 4
      AND os.status_time <= TIMESTAMP '2026-12-01 00:00:00')
"""

REDELIVERY_REPORT_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY placed_order_id
                                 ORDER BY delivery_time_planned DESC, id DESC) AS rn
    FROM delivery)
SELECT placed_order_id, COUNT(*) AS attempts,
       COUNT(CASE WHEN delivery_time_actual IS NULL AND rn > 1 THEN 1 END) AS failed,
       MIN(delivery_time_planned) AS first_planned,
       MAX(delivery_time_actual) AS arrived,
       COUNT(DISTINCT employee_id) AS employees
FROM r GROUP BY placed_order_id HAVING COUNT(*) >= 2
"""

EMPLOYEE_DELIVERY_PERFORMANCE_SQL = """
WITH d AS (
    SELECT employee_id, COUNT(*) AS deliveries, COUNT(delivery_time_actual) AS completed,
           COUNT(CASE WHEN delivery_time_actual <= delivery_time_planned THEN 1 END) AS on_time
    FROM delivery GROUP BY employee_id),
b AS (SELECT employee_id, COUNT(*) AS boxes FROM box GROUP BY employee_id),
g AS (
    SELECT x.employee_id, CAST(SUM(p.grade_employee) AS DOUBLE) AS gs,
           COUNT(p.grade_employee) AS gn
    FROM (SELECT DISTINCT employee_id, placed_order_id FROM delivery) x
    JOIN placed_order p ON p.id = x.placed_order_id
    GROUP BY x.employee_id)
SELECT e.id AS employee_id,
       CAST(COALESCE(d.deliveries, 0) AS BIGINT) AS deliveries,
       CAST(COALESCE(d.completed, 0) AS BIGINT) AS completed,
       CAST(COALESCE(d.on_time, 0) AS BIGINT) AS on_time,
       CAST(COALESCE(b.boxes, 0) AS BIGINT) AS boxes,
       CASE WHEN g.gn > 0 THEN g.gs / CAST(g.gn AS DOUBLE) END AS mean_grade
FROM employee e
LEFT JOIN d ON d.employee_id = e.id
LEFT JOIN b ON b.employee_id = e.id
LEFT JOIN g ON g.employee_id = e.id
"""

BOX_LOAD_BY_EMPLOYEE_SQL = """
SELECT b.employee_id, CAST(d.delivery_time_planned AS DATE) AS day,
       COUNT(*) AS boxes, COUNT(DISTINCT b.delivery_id) AS deliveries
FROM box b JOIN delivery d ON d.id = b.delivery_id
GROUP BY 1, 2
"""

SHIPMENT_RECONCILIATION_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
shipped AS (
    SELECT d.placed_order_id, d.id AS delivery_id, ib.item_id, ib.quantity, ib.is_replacement
    FROM item_in_box ib JOIN box b ON b.id = ib.box_id JOIN delivery d ON d.id = b.delivery_id),
nd AS (
    SELECT d.placed_order_id, COUNT(DISTINCT d.id) AS n
    FROM box b JOIN delivery d ON d.id = b.delivery_id GROUP BY d.placed_order_id),
ordered AS (
    SELECT placed_order_id, item_id, SUM(quantity) AS ordered
    FROM oi WHERE placed_order_id IN (SELECT placed_order_id FROM nd)
    GROUP BY 1, 2),
packed AS (
    SELECT placed_order_id, item_id,
           SUM(CASE WHEN NOT is_replacement THEN quantity END) AS packed,
           SUM(CASE WHEN is_replacement THEN quantity END) AS replaced
    FROM shipped GROUP BY 1, 2),
j AS (
    SELECT COALESCE(o.placed_order_id, p.placed_order_id) AS placed_order_id,
           COALESCE(o.item_id, p.item_id) AS item_id,
           CAST(COALESCE(o.ordered, 0) AS DECIMAL(20,3)) AS ordered,
           CAST(COALESCE(p.packed, 0) AS DECIMAL(20,3)) AS packed,
           CAST(COALESCE(p.replaced, 0) AS DECIMAL(20,3)) AS replaced
    FROM ordered o FULL OUTER JOIN packed p
      ON o.placed_order_id = p.placed_order_id AND o.item_id = p.item_id)
SELECT j.placed_order_id, j.item_id, j.ordered, j.packed, j.replaced,
       CASE WHEN j.packed = j.ordered * nd.n THEN 'ok'
            WHEN j.packed < j.ordered * nd.n THEN 'short' ELSE 'over' END AS status
FROM j JOIN nd ON nd.placed_order_id = j.placed_order_id
"""

REPLACEMENT_RATE_BY_ITEM_SQL = """
SELECT item_id, COUNT(*) AS contents,
       COUNT(CASE WHEN is_replacement THEN 1 END) AS replacements,
       CAST(COUNT(CASE WHEN is_replacement THEN 1 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
           AS share
FROM item_in_box GROUP BY item_id
"""

DELIVERY_SLOT_LOAD_SQL = """
WITH d AS (
    SELECT p.delivery_city_id, d.delivery_time_planned AS due, d.delivery_time_actual AS got
    FROM delivery d LEFT JOIN placed_order p ON p.id = d.placed_order_id),
slots AS (
    SELECT delivery_city_id, CAST(hour(due) AS INTEGER) AS hour, 1 AS planned,
           CASE WHEN got IS NULL THEN 0 ELSE 1 END AS completed, 0 AS arrived
    FROM d WHERE due IS NOT NULL
    UNION ALL
    SELECT delivery_city_id, CAST(hour(got) AS INTEGER), 0, 0, 1 FROM d WHERE got IS NOT NULL)
SELECT delivery_city_id, hour, CAST(SUM(planned) AS BIGINT) AS planned,
       CAST(SUM(completed) AS BIGINT) AS completed, CAST(SUM(arrived) AS BIGINT) AS arrived
FROM slots GROUP BY delivery_city_id, hour
"""
