"""The order mart: one wide stored row per order, the base table for analysts.

The facts about orders lie in six tables.  Each is first reduced to one row per order and stored as a
table bucketed by order id.  Joining them then needs no shuffle, and neither does any later job that
joins or groups the stored facts by order.  As every joined table has one row per order, two
deliveries or confirmations never double an order's value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.plans.dataset import keep_dataset
from shopflow.session import checkpoint_dir
from shopflow.sources.tables import ShopTables, one_per_id

KEY = "placed_order_id"


def order_facts(t: ShopTables) -> dict[str, DataFrame]:
    """What is known about orders, as tables with one row per order; rows repeated with one id count
    once, and the heaviest order costs one row per task, as rows are summed before they are moved."""

    def unique(table: str, *columns: str) -> DataFrame:
        return one_per_id(t.raw(table).select("id", *columns))

    def first_time(status: int):
        return F.min(F.when(F.col("status_catalog_id") == status, F.col("status_time")))

    deliveries = unique("delivery", KEY, "delivery_time_actual")
    replaced = (
        unique("item_in_box", "box_id", "is_replacement")
        .groupBy(F.col("box_id").alias("id"))
        .agg(F.count_if("is_replacement").alias("replacements"))
    )
    boxes = unique("box", "delivery_id").join(replaced, "id", "left").groupBy(F.col("delivery_id").alias("id")).agg(
        F.count("*").alias("boxes"), F.sum("replacements").alias("replacements")
    )
    return {
        "orders": unique("placed_order", "customer_id", "delivery_city_id", "time_placed").withColumnRenamed("id", KEY),
        "lines": unique("order_item", KEY, "quantity", "price").groupBy(KEY).agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("price").alias("value")
        ),
        # Copies of an event change no earliest time.
        "stages": t.raw("order_status").groupBy(KEY).agg(
            first_time(schema.CONFIRMED).alias("confirmed_at"),
            first_time(schema.IN_TRANSIT).alias("transit_at"),
            first_time(schema.DELIVERED).alias("delivered_at"),
        ),
        "shipping": deliveries.join(boxes, "id", "left").groupBy(KEY).agg(
            F.count("*").alias("attempts"),
            F.max("delivery_time_actual").alias("arrived_at"),
            F.sum("boxes").alias("boxes"),
            F.sum("replacements").alias("replacements"),
        ),
    }


def bucketed(df: DataFrame, name: str, folder: str, buckets: int) -> DataFrame:
    """``df`` stored under ``folder`` in ``buckets`` files by order id, known to the session's
    catalogue under ``name`` and a unique suffix."""
    table = f"{name}_{uuid.uuid4().hex}"
    (
        df.repartition(buckets, KEY)
        .write.bucketBy(buckets, KEY)
        .sortBy(KEY)
        .option("path", f"{folder.rstrip('/')}/{table}")
        .saveAsTable(table, format="parquet")
    )
    return df.sparkSession.table(table)


def order_mart(facts: dict[str, DataFrame]) -> DataFrame:
    """One row per order from the tables of :func:`order_facts`.  Facts of unknown orders are left
    out; counts and sums are 0 and times NULL where nothing is found."""

    def number(name: str, kind: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    joined = facts["orders"]
    for name in ("lines", "stages", "shipping"):
        joined = joined.join(facts[name], KEY, "left")
    return joined.select(
        KEY, "customer_id", "delivery_city_id", "time_placed",
        number("lines", "bigint"), number("units", "decimal(20,3)"), number("value", "decimal(20,2)"),
        "confirmed_at", "transit_at", "delivered_at",
        number("attempts", "bigint"), "arrived_at", number("boxes", "bigint"), number("replacements", "bigint"),
    )


def build_order_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bucketed facts and the mart under the checkpoint folder; returns the mart."""
    out = f"{checkpoint_dir(spark)}/order-mart"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    facts = {name: bucketed(df, name, out, buckets) for name, df in order_facts(ShopTables(spark, folder)).items()}
    return keep_dataset(spark, {"order_mart": order_mart(facts)}, out)["order_mart"]


# The same answer stated in SQL (DuckDB dialect) over the business tables registered as views.

ORDER_MART_SQL = """
WITH l AS (
    SELECT placed_order_id, COUNT(*) AS lines, SUM(quantity) AS units, SUM(price) AS value
    FROM (SELECT DISTINCT * FROM order_item) GROUP BY placed_order_id),
s AS (
    SELECT placed_order_id,
           MIN(CASE WHEN status_catalog_id = 2 THEN status_time END) AS confirmed_at,
           MIN(CASE WHEN status_catalog_id = 3 THEN status_time END) AS transit_at,
           MIN(CASE WHEN status_catalog_id = 4 THEN status_time END) AS delivered_at
    FROM order_status GROUP BY placed_order_id),
d AS (
    SELECT placed_order_id, COUNT(DISTINCT id) AS attempts, MAX(delivery_time_actual) AS arrived_at
    FROM delivery GROUP BY placed_order_id),
b AS (
    SELECT d.placed_order_id, COUNT(DISTINCT b.id) AS boxes,
           COUNT(DISTINCT CASE WHEN c.is_replacement THEN c.id END) AS replacements
    FROM delivery d JOIN box b ON b.delivery_id = d.id LEFT JOIN item_in_box c ON c.box_id = b.id
    GROUP BY d.placed_order_id)
SELECT p.id AS placed_order_id, p.customer_id, p.delivery_city_id, p.time_placed,
       COALESCE(l.lines, 0) AS lines, CAST(COALESCE(l.units, 0) AS DECIMAL(20,3)) AS units,
       CAST(COALESCE(l.value, 0) AS DECIMAL(20,2)) AS value,
       s.confirmed_at, s.transit_at, s.delivered_at,
       COALESCE(d.attempts, 0) AS attempts, d.arrived_at,
       COALESCE(b.boxes, 0) AS boxes, COALESCE(b.replacements, 0) AS replacements
FROM (SELECT DISTINCT id, customer_id, delivery_city_id, time_placed FROM placed_order) p
LEFT JOIN l ON l.placed_order_id = p.id
LEFT JOIN s ON s.placed_order_id = p.id
LEFT JOIN d ON d.placed_order_id = p.id
LEFT JOIN b ON b.placed_order_id = p.id
"""
