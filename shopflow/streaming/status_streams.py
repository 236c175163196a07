"""Streaming jobs over the status history and deliveries.

Each function takes streaming DataFrames (for example ``spark.readStream`` over the table's
files, in arrival order) and starts a query whose results survive restarts: state and
progress live in the checkpoint location, results in an exactly-once sink.  No row is dropped
for lateness, so the aggregates keep state for every key without a watermark; duplicated
event rows are removed by id (or collapse into per-key id sets) before they are counted.

``run_to_end`` drives a query until its input is exhausted, which is how a batch of files is
replayed as a stream; the ``*_result`` functions read the final result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow import schema
from shopflow.functions.timecols import big_sum, epoch_us, mean_half_away, micros_between
from shopflow.streaming.sinks import KeyedBatchSink


def run_to_end(query: StreamingQuery) -> None:
    query.processAllAvailable()
    query.stop()


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .start()
    )


# Current status per order -----------------------------------------------------------------


def start_order_current_status(events: DataFrame, sink_folder: str, checkpoint: str) -> StreamingQuery:
    """Per order: the latest event (time, then status id, then id) and its distinct event
    ids; copies of an event collapse in the id set."""
    agg = events.groupBy("placed_order_id").agg(
        F.max(F.struct("status_time", "status_catalog_id", "id")).alias("last"),
        F.collect_set("id").alias("ids"),
    )
    return _start(agg, KeyedBatchSink(sink_folder, ["placed_order_id"]), checkpoint)


def order_current_status_result(spark: SparkSession, sink_folder: str, status_catalog: DataFrame) -> DataFrame:
    state = KeyedBatchSink(sink_folder, ["placed_order_id"]).read(spark)
    catalog = status_catalog.select(F.col("id").alias("status_catalog_id"), "status_name")
    return state.select(
        "placed_order_id",
        F.col("last.status_catalog_id").alias("status_catalog_id"),
        F.col("last.status_time").alias("status_time"),
        F.size("ids").cast("long").alias("events"),
    ).join(catalog, "status_catalog_id", "left").select(
        "placed_order_id", "status_catalog_id", "status_name", "status_time", "events"
    )


# Hourly counts ------------------------------------------------------------------------------


HOURLY_KEYS = ["window_start", "status_catalog_id", "placed_order_id"]


def start_hourly_status_counts(events: DataFrame, sink_folder: str, checkpoint: str) -> StreamingQuery:
    """Distinct events per tumbling hour of status_time, status and order, so the state of a busy
    hour is spread over its orders; late events update their own hour."""
    agg = (
        events.dropDuplicates(["id"])
        .groupBy(F.window("status_time", "1 hour").alias("w"), "status_catalog_id", "placed_order_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "status_catalog_id", "placed_order_id", "events")
    )
    return _start(agg, KeyedBatchSink(sink_folder, HOURLY_KEYS), checkpoint)


def hourly_status_counts_result(spark: SparkSession, sink_folder: str) -> DataFrame:
    """Events and orders per hour and status."""
    per_order = KeyedBatchSink(sink_folder, HOURLY_KEYS).read(spark)
    return per_order.groupBy("window_start", "status_catalog_id").agg(
        F.sum("events").alias("events"), F.count("placed_order_id").alias("orders")
    )


# Late delivery alerts ------------------------------------------------------------------------


def start_late_delivery_alerts(deliveries: DataFrame, sink_folder: str, checkpoint: str) -> StreamingQuery:
    """One alert per delivery whose actual time is after its planned time, appended to a
    Parquet sink (exactly once through the sink's own commit log)."""
    alerts = (
        deliveries.dropDuplicates(["id"])
        .where(F.col("delivery_time_actual") > F.col("delivery_time_planned"))
        .select(
            F.col("id").alias("delivery_id"),
            "placed_order_id",
            "employee_id",
            micros_between("delivery_time_planned", "delivery_time_actual").alias("late_us"),
        )
    )
    return (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_folder)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def late_delivery_alerts_result(spark: SparkSession, sink_folder: str) -> DataFrame:
    return spark.read.parquet(sink_folder)


# Daily confirmed revenue ---------------------------------------------------------------------


def start_daily_confirmed_revenue(events: DataFrame, sink_folder: str, checkpoint: str) -> StreamingQuery:
    """Per order, the earliest confirmation seen so far.  Revenue is joined when the result is
    read, so no micro-batch scans the order lines."""
    firsts = events.where(F.col("status_catalog_id") == schema.CONFIRMED).groupBy(
        "placed_order_id"
    ).agg(F.min("status_time").alias("first_confirmed"))
    return _start(firsts, KeyedBatchSink(sink_folder, ["placed_order_id"]), checkpoint)


def daily_confirmed_revenue_result(spark: SparkSession, sink_folder: str, order_item: DataFrame) -> DataFrame:
    """Confirmed orders and their revenue (each line once) per day of the first confirmation."""
    revenue = order_item.dropDuplicates(["id"]).groupBy("placed_order_id").agg(
        F.sum("price").alias("revenue")
    )
    confirmed = KeyedBatchSink(sink_folder, ["placed_order_id"]).read(spark)
    per_order = confirmed.join(revenue, "placed_order_id", "left")
    return per_order.groupBy(F.to_date("first_confirmed").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


# Dispatch times per city from two streams -----------------------------------------------------


def start_confirmation_stream(events: DataFrame, sink_folder: str, checkpoint: str) -> StreamingQuery:
    """Per order: distinct confirmation events, the exact sum of their times, first and last."""
    agg = (
        events.where(F.col("status_catalog_id") == schema.CONFIRMED)
        .dropDuplicates(["id"])
        .groupBy("placed_order_id")
        .agg(
            F.count(F.lit(1)).alias("n_conf"),
            big_sum(epoch_us("status_time")).alias("conf_us"),
            F.min("status_time").alias("first_conf"),
            F.max("status_time").alias("last_conf"),
        )
    )
    return _start(agg, KeyedBatchSink(sink_folder, ["placed_order_id"]), checkpoint)


def start_delivery_stream(deliveries: DataFrame, sink_folder: str, checkpoint: str) -> StreamingQuery:
    """Per order: deliveries, those with an actual time, the exact sum of actual times, first
    and last."""
    agg = (
        deliveries.dropDuplicates(["id"])
        .groupBy("placed_order_id")
        .agg(
            F.count(F.lit(1)).alias("n_deliv"),
            F.count("delivery_time_actual").alias("n_timed"),
            big_sum(epoch_us("delivery_time_actual")).alias("actual_us"),
            F.min("delivery_time_actual").alias("first_actual"),
            F.max("delivery_time_actual").alias("last_actual"),
        )
    )
    return _start(agg, KeyedBatchSink(sink_folder, ["placed_order_id"]), checkpoint)


def city_dispatch_times_result(
    spark: SparkSession, conf_folder: str, deliv_folder: str, placed_order: DataFrame
) -> DataFrame:
    """Join the two per-order states on placed_order_id (every confirmation pairs with every
    delivery, whichever arrived first) and sum the pairs per delivery city."""
    conf = KeyedBatchSink(conf_folder, ["placed_order_id"]).read(spark)
    deliv = KeyedBatchSink(deliv_folder, ["placed_order_id"]).read(spark)
    orders = placed_order.select(F.col("id").alias("placed_order_id"), "delivery_city_id")
    n_conf = F.col("n_conf")
    per_order = conf.join(deliv, "placed_order_id").select(
        "placed_order_id",
        (n_conf * F.col("n_deliv")).alias("pairs"),
        (n_conf * F.col("n_timed")).alias("timed"),
        (F.col("actual_us") * n_conf.cast("decimal(20,0)") - F.col("conf_us") * F.col("n_timed").cast("decimal(20,0)"))
        .cast("decimal(38,0)")
        .alias("sum_us"),
        micros_between("last_conf", "first_actual").alias("min_us"),
        micros_between("first_conf", "last_actual").alias("max_us"),
    )
    g = per_order.join(orders, "placed_order_id").where(F.col("delivery_city_id").isNotNull()).groupBy(
        "delivery_city_id"
    ).agg(
        F.sum("pairs").alias("pairs"),
        F.sum("timed").alias("timed"),
        F.sum("sum_us").alias("sum_us"),
        F.min("min_us").alias("min_us"),
        F.max("max_us").alias("max_us"),
    )
    return g.select(
        "delivery_city_id",
        "pairs",
        "timed",
        mean_half_away("sum_us", "timed").alias("mean_us"),
        F.when(F.col("timed") > 0, F.col("min_us")).alias("min_us"),
        F.when(F.col("timed") > 0, F.col("max_us")).alias("max_us"),
    )
