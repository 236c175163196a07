"""Per-order building blocks shared by the reports and order analytics.

The reports pair every order line with every confirmation event and every delivery of the same
order.  Materialising those pairs multiplies rows by the number of confirmations and deliveries
of each order; instead, each fact table is reduced to one row per order first (with map-side
partial aggregation, so a hot order costs one row per task), and the pair sums are recovered
exactly from the per-order sums:

    sum over pairs (actual_d - confirmed_c) = n_conf * sum(actual) - n_timed * sum(confirmed)

All per-order frames are keyed by ``placed_order_id`` and join each other on it.  Inputs are
tables without copies (as :class:`shopflow.sources.tables.ShopTables` gives them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.functions.timecols import big_sum, epoch_us


def status_ids_named(status_catalog: DataFrame, name: str) -> DataFrame:
    """Catalog ids whose name equals ``name`` exactly (case and spaces count)."""
    return status_catalog.where(F.col("status_name") == F.lit(name)).select(
        F.col("id").alias("status_catalog_id")
    )


def confirmation_events(order_status: DataFrame, status_catalog: DataFrame) -> DataFrame:
    """'order confirmed' events of a status history without copies: id, placed_order_id,
    status_time."""
    confirmed = status_ids_named(status_catalog, schema.CONFIRMED_NAME)
    events = order_status.select("id", "placed_order_id", "status_catalog_id", "status_time")
    events = events.join(confirmed, "status_catalog_id", "left_semi")
    return events.select("id", "placed_order_id", "status_time")


def order_confirmations(order_status: DataFrame, status_catalog: DataFrame) -> DataFrame:
    """One row per order with a confirmation: n_conf, conf_us (exact sum of the event times in
    microseconds), first_conf and last_conf."""
    events = confirmation_events(order_status, status_catalog)
    return events.groupBy("placed_order_id").agg(
        F.count(F.lit(1)).alias("n_conf"),
        big_sum(epoch_us("status_time")).alias("conf_us"),
        F.min("status_time").alias("first_conf"),
        F.max("status_time").alias("last_conf"),
    )


def order_lines(order_item: DataFrame) -> DataFrame:
    """From order lines without copies, one row per order with lines: n_lines, value_once (sum of non-NULL line prices, NULL if
    none), units (sum of quantities)."""
    lines = order_item.select("id", "placed_order_id", "quantity", "price")
    return lines.groupBy("placed_order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("price").alias("value_once"),
        F.sum("quantity").alias("units"),
    )


def order_deliveries(delivery: DataFrame) -> DataFrame:
    """One row per order with deliveries: n_deliv, n_timed (with an actual time), actual_us
    (exact sum of actual times in microseconds), first_actual and last_actual."""
    d = delivery.select("placed_order_id", "delivery_time_actual")
    return d.groupBy("placed_order_id").agg(
        F.count(F.lit(1)).alias("n_deliv"),
        F.count("delivery_time_actual").alias("n_timed"),
        big_sum(epoch_us("delivery_time_actual")).alias("actual_us"),
        F.min("delivery_time_actual").alias("first_actual"),
        F.max("delivery_time_actual").alias("last_actual"),
    )


def order_dispatch(
    order_status: DataFrame, status_catalog: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Dispatch-time pairs summarised per order.

    A pair is one confirmation event and one delivery of the same order; its dispatch time is
    the delivery's actual time minus the event time (NULL without an actual time).  Per order:
    ``pairs``, ``timed`` (pairs with a dispatch time), ``sum_us`` (exact sum of their dispatch
    times), ``min_us`` and ``max_us``.  Only orders with at least one pair appear.
    """
    conf = order_confirmations(order_status, status_catalog)
    deliv = order_deliveries(delivery)
    j = conf.join(deliv, "placed_order_id")
    n_conf = F.col("n_conf")
    return j.select(
        "placed_order_id",
        (n_conf * F.col("n_deliv")).alias("pairs"),
        (n_conf * F.col("n_timed")).alias("timed"),
        (
            F.col("actual_us") * n_conf.cast("decimal(20,0)")
            - F.col("conf_us") * F.col("n_timed").cast("decimal(20,0)")
        )
        .cast("decimal(38,0)")
        .alias("sum_us"),
        F.timestamp_diff("MICROSECOND", F.col("last_conf"), F.col("first_actual")).alias("min_us"),
        F.timestamp_diff("MICROSECOND", F.col("first_conf"), F.col("last_actual")).alias("max_us"),
    )
