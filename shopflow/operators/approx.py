"""Sketch-based and sampled summaries: distinct shoppers per city, dispatch-time quantiles,
heavy-hitter items and a reproducible stratified sample of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.keyed_random import keyed_uniform
from shopflow.functions.timecols import micros_between
from shopflow.operators.order_facts import confirmation_events
from shopflow.operators.sampling import attach_one_row
from shopflow.sources.tables import ShopTables, table_job

EXACT_BELOW = 200  # cities whose sketch estimate is at most this are counted exactly


def approx_distinct_customers_by_city(t: ShopTables, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering shoppers per delivery city: a HyperLogLog++ estimate (relative
    standard deviation ``rsd``), replaced by the exact count for cities whose estimate is
    small, where a sketch's relative error matters most.  The exact pass shuffles only the
    distinct (city, shopper) pairs of those small cities."""
    orders = t["placed_order"].where(F.col("delivery_city_id").isNotNull()).select(
        "delivery_city_id", "customer_id"
    )
    est = orders.groupBy("delivery_city_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )
    small = est.where(F.col("customers") <= EXACT_BELOW).select("delivery_city_id")
    exact = (
        orders.join(small, "delivery_city_id", "left_semi")
        .groupBy("delivery_city_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("delivery_city_id")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, "delivery_city_id", "left").select(
        "delivery_city_id", F.coalesce("_exact", "customers").cast("long").alias("customers")
    )


def dispatch_pairs(t: ShopTables) -> DataFrame:
    """Timed dispatch pairs (confirmation event x delivery of the same order):
    placed_order_id, dispatch_us."""
    conf = confirmation_events(t["order_status"], t["status_catalog"])
    d = t["delivery"].where(F.col("delivery_time_actual").isNotNull()).select(
        "placed_order_id", "delivery_time_actual"
    )
    j = conf.join(d, "placed_order_id")
    return j.select(
        "placed_order_id", micros_between("status_time", "delivery_time_actual").alias("dispatch_us")
    )


def approx_dispatch_quantiles(t: ShopTables, accuracy: int = 10_000) -> DataFrame:
    """Per delivery city: exact number of timed dispatch pairs and approximate 50th, 90th and
    99th percentiles (rank error about 1/accuracy of n), from mergeable per-task summaries."""
    orders = t["placed_order"].select(F.col("id").alias("placed_order_id"), "delivery_city_id")
    j = dispatch_pairs(t).join(orders, "placed_order_id").where(
        F.col("delivery_city_id").isNotNull()
    )
    q = F.percentile_approx("dispatch_us", [0.5, 0.9, 0.99], accuracy)
    g = j.groupBy("delivery_city_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "delivery_city_id",
        "n",
        F.col("_q")[0].cast("long").alias("p50_us"),
        F.col("_q")[1].cast("long").alias("p90_us"),
        F.col("_q")[2].cast("long").alias("p99_us"),
    )


def approx_heavy_hitter_items(t: ShopTables, share: float = 0.01) -> DataFrame:
    """Items on more than ``share`` of all order lines, with their line counts.  Counts per
    item are combined on each task before the shuffle, so they are exact at the cost of one
    small aggregate; the threshold is applied against the total line count."""
    lines = t.distinct("order_item", "item_id")
    per_item = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    j = attach_one_row(per_item, total)
    return j.where(F.col("lines") > F.col("_n") * F.lit(share)).select("item_id", "lines")


def stratified_order_sample(t: ShopTables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each order kept with chance ``fraction``, decided by ``seed`` and its id alone, so every
    delivery city (NULL included) is sampled at the same rate, the same seed keeps the same
    orders however the data is split, and a kept order stays kept when rows are added."""
    orders = t["placed_order"]
    return orders.where(keyed_uniform(seed, "order_sample", "id") < F.lit(fraction))


_job = table_job


approx_distinct_customers_by_city_job = _job(approx_distinct_customers_by_city)
approx_dispatch_quantiles_job = _job(approx_dispatch_quantiles)
approx_heavy_hitter_items_job = _job(approx_heavy_hitter_items)
stratified_order_sample_job = _job(stratified_order_sample)
