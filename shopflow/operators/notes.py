"""The notes table: free texts about orders, gathered from where they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.functions.text import strip_space
from shopflow.operators.ranking import positions
from shopflow.session import checkpoint_dir
from shopflow.sources.runs import mark_complete, new_run_folder
from shopflow.sources.tables import ShopTables, one_per_id, read_table, table_path


def order_notes(t: ShopTables) -> DataFrame:
    """One note per text that is not blank in the details of orders and status events and the notes of
    deliveries, if its order exists.

    Notes are numbered from 1 by time; at equal times orders come first, then status events, then
    deliveries, each by the id of their row.  Ids of shoppers and employees that do not exist are NULL;
    rows repeated with one id count once."""
    none = F.lit(None).cast("bigint")
    orders = one_per_id(t.raw("placed_order").select("id", "customer_id", "time_placed", "details"))
    sources = [
        ("placed_order", F.col("id"), none, F.col("customer_id"), "time_placed", "details"),
        ("order_status", F.col("placed_order_id"), none, none, "status_time", "details"),
        ("delivery", F.col("placed_order_id"), F.col("employee_id"), none, "delivery_time_planned", "notes"),
    ]
    texts = None
    for rank, (table, order, employee, customer, time, text) in enumerate(sources):
        # Few rows have a text, so blanks go before copies are removed and orders looked up.
        rows = one_per_id(t.raw(table).where(strip_space(F.col(text)) != "")).select(
            order.alias("placed_order_id"), employee.alias("employee_id"), customer.alias("customer_id"),
            F.col(time).alias("note_time"), F.col(text).alias("note_text"), F.lit(rank).alias("source"), F.col("id").alias("row_id"),
        )
        texts = rows if texts is None else texts.unionByName(rows)
    known = texts.join(orders.select(F.col("id").alias("placed_order_id")), "placed_order_id", "left_semi")
    for column, table in (("employee_id", "employee"), ("customer_id", "shopper")):
        people = t.raw(table).select(F.col("id").alias(column), F.col("id").alias("found")).distinct()
        known = known.join(people, column, "left").withColumn(column, F.col("found")).drop("found")
    numbered = positions(known, [F.asc("note_time"), F.asc("source"), F.asc("row_id")], name="id")
    return numbered.select(*[F.col(c.name).cast(c.dtype) for c in schema.NOTES])


def write_notes(notes: DataFrame, out_folder: str) -> DataFrame:
    """Keep the notes as a table in a new run folder under ``out_folder``; a note without one of the
    required values stops the run."""
    spark = notes.sparkSession
    required = [F.when(F.col(c.name).isNull(), F.raise_error(F.lit(f"a note without {c.name}"))).otherwise(F.col(c.name)).alias(c.name)
                if c.required else F.col(c.name) for c in schema.NOTES]
    run = new_run_folder(out_folder)
    notes.select(*required).write.parquet(table_path(run, "notes"))
    mark_complete(spark, run, ["notes"])
    return read_table(spark, run, "notes")


def fill_order_notes_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_notes(order_notes(ShopTables(spark, folder)), f"{checkpoint_dir(spark)}/notes")


# The same answer stated in SQL (DuckDB dialect) over the business tables registered as views.

ORDER_NOTES_SQL = r"""
WITH texts AS (
    SELECT DISTINCT id AS row_id, 0 AS source, id AS placed_order_id, CAST(NULL AS BIGINT) AS employee_id,
           customer_id, time_placed AS note_time, details AS note_text FROM placed_order
    UNION ALL
    SELECT DISTINCT id, 1, placed_order_id, NULL, NULL, status_time, details FROM order_status
    UNION ALL
    SELECT DISTINCT id, 2, placed_order_id, employee_id, NULL, delivery_time_planned, notes FROM delivery)
SELECT row_number() OVER (ORDER BY note_time, source, row_id) AS id, placed_order_id,
       CASE WHEN employee_id IN (SELECT id FROM employee) THEN employee_id END AS employee_id,
       CASE WHEN customer_id IN (SELECT id FROM shopper) THEN customer_id END AS customer_id,
       note_time, note_text
FROM texts
WHERE regexp_replace(note_text, '\s', '', 'g') <> '' AND placed_order_id IN (SELECT id FROM placed_order)
"""
