"""Surrogate keys and get-or-create dimension rows.

New rows get consecutive ids by a total order, numbered across the cluster (no single-partition
window); ids continue after the greatest existing one, so appended rows never collide.  Unit
names are mapped to unit ids, and names not in the unit table become new units whose ids
follow in order of first appearance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.ranking import positions
from shopflow.session import checkpoint_dir
from shopflow.sources.runs import new_run_folder
from shopflow.sources.tables import ShopTables, table_path


def assign_surrogate_keys(df: DataFrame, order: list, start: int = 1, name: str = "new_id") -> DataFrame:
    """Add ``name``: consecutive ids from ``start`` by ``order`` (total), the same for any
    partitioning.  Pass ``start = current greatest id + 1`` to append."""
    return positions(df, order, name=name, start=start)


def next_id(df: DataFrame, column: str = "id") -> int:
    """The id that appended rows start from: greatest existing id + 1 (1 for an empty table)."""
    top = df.agg(F.max(column).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def status_surrogate_keys(t: ShopTables, start: int = 1) -> DataFrame:
    """Status events numbered by (status_time, placed_order_id, status_catalog_id, id): the
    old id and its new id."""
    ev = t["order_status"].select("id", "placed_order_id", "status_catalog_id", "status_time")
    order = [F.asc("status_time"), F.asc("placed_order_id"), F.asc("status_catalog_id"), F.asc("id")]
    return assign_surrogate_keys(ev, order, start).select("id", "new_id")


def get_or_create_units(t: ShopTables) -> tuple[DataFrame, DataFrame]:
    """Map each item's unit name to a unit id, creating missing units.

    An item's name is the unit_name of its unit when that unit exists, else ``u`` followed by
    the unit id; items without a unit are skipped.  A name equal to an existing unit name takes
    the lowest id with that name; new names get ids after the greatest unit id, in order of the
    lowest item id that names them.  Returns (item_id, unit_name, unit_id) and the new units."""
    units = t["unit"]
    items = t["item"].where(F.col("unit_id").isNotNull()).select(
        F.col("id").alias("item_id"), F.col("unit_id").alias("_uid")
    )
    named = items.join(
        units.select(F.col("id").alias("_uid"), F.col("unit_name").alias("_known")), "_uid", "left"
    ).select(
        "item_id",
        F.coalesce(F.col("_known"), F.concat(F.lit("u"), F.col("_uid").cast("string"))).alias("unit_name"),
    )
    existing = units.groupBy("unit_name").agg(F.min("id").alias("unit_id"))
    new_names = (
        named.join(existing, "unit_name", "left_anti")
        .groupBy("unit_name")
        .agg(F.min("item_id").alias("_first"))
    )
    new_units = positions(
        new_names, [F.asc("_first"), F.asc("unit_name")], name="unit_id", start=next_id(units)
    ).select(F.col("unit_id").alias("id"), "unit_name", F.lit(None).cast("string").alias("unit_short"))
    all_ids = existing.unionByName(new_units.select("unit_name", F.col("id").alias("unit_id")))
    mapping = named.join(all_ids, "unit_name", "left").select("item_id", "unit_name", "unit_id")
    return mapping, new_units


def append_units(unit_path: str, new_units: DataFrame) -> None:
    """Append the new unit rows to the unit table at ``unit_path``."""
    new_units.write.mode("append").parquet(unit_path)


def assign_surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_surrogate_keys(ShopTables(spark, folder))


def get_or_create_units_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map every item to a unit; existing and new units are written as one table to a run folder
    on the shared storage."""
    t = ShopTables(spark, folder)
    mapping, new_units = get_or_create_units(t)
    units = table_path(new_run_folder(f"{checkpoint_dir(spark)}/units"), "unit")
    t["unit"].select(*new_units.columns).write.parquet(units)
    append_units(units, new_units)
    return mapping


# The same answers stated in SQL (DuckDB dialect) over the business tables registered as views
# under their names; tests compare each job with its statement.

STATUS_SURROGATE_KEYS_SQL = """
WITH os AS (SELECT DISTINCT id, placed_order_id, status_catalog_id, status_time FROM order_status)
SELECT id, row_number() OVER (ORDER BY status_time, placed_order_id, status_catalog_id, id) AS new_id
FROM os
"""

GET_OR_CREATE_UNITS_SQL = """
WITH named AS (
    SELECT i.id AS item_id, COALESCE(u.unit_name, 'u' || CAST(i.unit_id AS VARCHAR)) AS unit_name
    FROM item i LEFT JOIN unit u ON u.id = i.unit_id
    WHERE i.unit_id IS NOT NULL),
existing AS (SELECT unit_name, MIN(id) AS unit_id FROM unit GROUP BY unit_name),
new_names AS (
    SELECT unit_name, MIN(item_id) AS first_item FROM named
    WHERE unit_name NOT IN (SELECT unit_name FROM unit) GROUP BY unit_name),
numbered AS (
    SELECT unit_name,
           COALESCE((SELECT MAX(id) FROM unit), 0)
             + row_number() OVER (ORDER BY first_item, unit_name) AS unit_id
    FROM new_names),
all_ids AS (SELECT unit_name, unit_id FROM existing UNION ALL SELECT unit_name, unit_id FROM numbered)
SELECT n.item_id, n.unit_name, a.unit_id FROM named n LEFT JOIN all_ids a ON a.unit_name = n.unit_name
"""
