"""Whole synthetic datasets: a first generation run, and further runs appended to an existing
dataset.

:func:`build_dataset` composes the builders in the order the shop's generator runs them:
customers, items, orders with their status history and deliveries, ten employees, then order
lines and boxes.  Because deliveries are made before any employee exists, they carry no
employee; ``fix_defects=True`` makes the employees first (with their columns aligned).

:func:`append_dataset_run` runs generation again on an existing dataset: new rows get ids after
the current greatest ids (and box codes continue their running number), new orders may go to
old or new customers, and the existing rows are returned unchanged.  :func:`keep_appended` stores
only the new rows, beside the parts that hold the old ones.

:func:`generate_shop_from_seeds` goes all the way from seed files to a checked shop: install, generate,
write, validate what was written, and only then make it readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.operators import builders as b
from shopflow.operators import constraints as cs
from shopflow.operators.keys import next_id
from shopflow.operators.ranking import positions
from shopflow.session import checkpoint_dir
from shopflow.sources.install import install_shop_dataset, installed_shop
from shopflow.sources.provision import status_catalog_rows
from shopflow.sources.runs import mark_complete, new_run_folder
from shopflow.sources.tables import ShopTables, read_table, table_path

SHOPPER_COLUMNS = [c.name for c in schema.TABLES["shopper"]]


def _numbered(df: DataFrame, order: list, start: int) -> DataFrame:
    return positions(df, order, name="id", start=start)


def _kept(df: DataFrame) -> DataFrame:
    """Materialise a generated table in the checkpoint folder: later tables join it, and the
    random draws behind it are evaluated once."""
    return df.checkpoint(eager=True)


def _generate(
    t: ShopTables,
    n_customers: int,
    n_orders: int,
    n_items: int,
    avg_units: int,
    seed: int,
    as_of: dt.datetime,
    fix_defects: bool,
    start: dict[str, int],
    existing_customers: DataFrame | None,
    existing_employees: DataFrame | None,
    box_number: int,
) -> dict[str, DataFrame]:
    spark = t.spark
    customers = _kept(b.build_customers(t, n_customers, seed, as_of, first_id=start["shopper"]))
    items, units = b.build_items(t, n_items, seed, first_id=start["item"], first_unit_id=start["unit"])
    items, units = _kept(items), _kept(units)
    pool = customers
    if existing_customers is not None:
        old = b.order_rates(ShopTables.from_frames(spark, {"shopper": existing_customers}), seed)
        pool = pool.unionByName(old.select(*pool.columns))
    pool = pool.where(F.col("delivery_city_id").isNotNull() & F.col("delivery_address").isNotNull())
    employees = _kept(b.build_employees(t, 10, seed, fix_defects, first_id=start["employee"]))
    orders = _kept(b.build_orders(t, n_orders, seed, as_of, customers=pool, first_id=start["placed_order"]))
    history = b.numbered_status_history(orders, seed, as_of, fix_defects, first_id=start["order_status"])
    order_status = history.select("id", "placed_order_id", "status_catalog_id", "status_time", F.lit(None).cast("string").alias("details"))
    order_status = _kept(order_status)
    if fix_defects or existing_employees is not None:
        staff = employees if existing_employees is None else existing_employees.unionByName(employees)
    else:
        staff = spark.createDataFrame([], schema.struct_type("employee"))
    deliveries = b.build_deliveries(order_status, staff, seed)
    delivery = _numbered(
        deliveries, [F.asc("delivery_time_planned"), F.asc("placed_order_id")], start["delivery"]
    ).select("id", "delivery_time_planned", "delivery_time_actual", "notes", "placed_order_id", "employee_id")
    delivery = _kept(delivery)
    lines = b.numbered_order_lines(orders, items, avg_units, seed, first_id=start["order_item"])
    order_item = _kept(lines.select("id", "placed_order_id", "item_id", "quantity", "price"))
    all_staff = employees if existing_employees is None else existing_employees.unionByName(employees)
    packed = b.pack_boxes(order_status, delivery, order_item, all_staff, seed, first_number=box_number)
    box, item_in_box = b.box_tables(_kept(packed), start["box"], start["item_in_box"])
    return {
        "unit": units,
        "item": items,
        "shopper": customers.select(*SHOPPER_COLUMNS),
        "customer_personality": customers.select("id", "placed_orders_rate"),
        "employee": employees,
        "placed_order": orders,
        "order_status": order_status,
        "delivery": delivery,
        "order_item": order_item,
        "box": box,
        "item_in_box": item_in_box,
    }


def build_dataset(
    t: ShopTables,
    n_customers: int,
    n_orders: int,
    n_items: int,
    avg_units: int = 5,
    seed: int = b.DEFAULT_SEED,
    as_of: dt.datetime = b.AS_OF,
    fix_defects: bool = False,
) -> dict[str, DataFrame]:
    """A full related dataset generated from the vocabularies of ``t`` (shoppers, items, units)
    and its cities: every business table plus the customers' order-rate weights."""
    start = {k: 1 for k in schema.TABLES}
    tables = _generate(t, n_customers, n_orders, n_items, avg_units, seed, as_of, fix_defects,
                       start, None, None, 0)
    tables["city"] = t["city"]
    tables["status_catalog"] = status_catalog_rows(t.spark)
    return tables


def _box_counter(box: DataFrame) -> int:
    top = box.agg(F.max(F.regexp_extract("box_code", r"^BX([0-9]+)$", 1).cast("long"))).first()[0]
    return 0 if top is None else int(top) + 1


def further_rows(
    t: ShopTables,
    n_customers: int,
    n_orders: int,
    n_items: int,
    avg_units: int = 5,
    seed: int = b.DEFAULT_SEED + 1,
    as_of: dt.datetime = b.AS_OF,
) -> dict[str, DataFrame]:
    """The rows that a further generation run adds to ``t``, by table: ids continue after each
    table's greatest id, the box code counter continues, and units are added only for names not
    yet in the unit table."""
    start = {k: next_id(t.raw(k)) for k in schema.TABLES}
    new = _generate(
        t, n_customers, n_orders, n_items, avg_units, seed, as_of, True, start,
        t["shopper"], t["employee"], _box_counter(t["box"]),
    )
    # Units: reuse existing names, add the new ones.
    old_units = t["unit"]
    unit_map = new["unit"].select(F.col("id").alias("_gen"), "unit_name").join(
        old_units.groupBy("unit_name").agg(F.min("id").alias("_old")), "unit_name", "left"
    )
    added = unit_map.where(F.col("_old").isNull())
    added = positions(added, [F.asc("_gen")], name="_new", start=start["unit"])
    remap = unit_map.where(F.col("_old").isNotNull()).select("_gen", F.col("_old").alias("_to")).unionByName(
        added.select("_gen", F.col("_new").alias("_to"))
    )
    new["item"] = new["item"].join(remap.withColumnRenamed("_gen", "unit_id"), "unit_id", "left").select(
        "id", "item_name", "price", "item_photo", "description", F.col("_to").alias("unit_id")
    )
    new["unit"] = added.select(F.col("_new").alias("id"), "unit_name", F.lit(None).cast("string").alias("unit_short"))
    return new


def append_dataset_run(
    t: ShopTables,
    n_customers: int,
    n_orders: int,
    n_items: int,
    avg_units: int = 5,
    seed: int = b.DEFAULT_SEED + 1,
    as_of: dt.datetime = b.AS_OF,
) -> dict[str, DataFrame]:
    """Every business table of ``t`` with :func:`further_rows` appended."""
    new = further_rows(t, n_customers, n_orders, n_items, avg_units, seed, as_of)
    old = {table: t.raw(table) for table in schema.TABLES}
    out = {table: df.unionByName(new[table].select(*df.columns)) if table in new else df for table, df in old.items()}
    out["customer_personality"] = new["customer_personality"]
    return out


def keep_appended(
    spark: SparkSession, stored: dict[str, list[str]], new: dict[str, DataFrame], out_folder: str
) -> dict[str, DataFrame]:
    """Add the rows ``new`` to tables that lie in the folders ``stored`` (by table).

    Only the new rows are written, into a new run folder under ``out_folder``; its marker lists them
    after the folders that exist, which stay as they are.  Tables take the columns and types of their
    first folder.  Returns the tables as they can be read now; a run that stops before its marker adds
    nothing.  One run may append at a time."""
    run = new_run_folder(out_folder)
    parts = dict(stored)
    for name, df in new.items():
        if name in stored:
            types = spark.read.parquet(stored[name][0]).schema
            df = df.select(*[F.col(field.name).cast(field.dataType) for field in types])
        df.write.parquet(table_path(run, name))
        parts[name] = [*stored.get(name, []), table_path(run, name)]
    mark_complete(spark, run, list(new), parts)
    return {name: spark.read.parquet(*folders) for name, folders in parts.items()}


def keep_dataset(spark: SparkSession, tables: dict[str, DataFrame], out_folder: str) -> dict[str, DataFrame]:
    """Write every table into a new run folder under ``out_folder``, with the completion marker
    last, and return the tables as stored."""
    run = new_run_folder(out_folder)
    for name, df in tables.items():
        df.write.parquet(table_path(run, name))
    mark_complete(spark, run, list(tables))
    return {name: read_table(spark, run, name) for name in tables}


class InvalidDataset(ValueError):
    """A generated dataset breaks a declared constraint; ``run`` is the unfinished run's folder."""

    def __init__(self, run: str, findings: list):
        super().__init__(f"{run} was not completed; first findings: " + "; ".join(map(str, findings)))
        self.run, self.findings = run, findings


def keep_valid_dataset(spark: SparkSession, tables: dict[str, DataFrame], out_folder: str) -> dict[str, DataFrame]:
    """Like :func:`keep_dataset`, but the run is completed only if the business tables, as they were
    written, have all required values, unique ids and no reference without its parent.  Otherwise
    :class:`InvalidDataset` is raised and no reader finds any of the tables."""
    run = new_run_folder(out_folder)
    for name, df in tables.items():
        df.write.parquet(table_path(run, name))
    written = {name: read_table(spark, run, name) for name in tables}
    t = ShopTables.from_frames(spark, written)
    checks = cs.check_not_null(t).unionByName(cs.check_foreign_key(t))
    repeating = cs.tables_with_bad_ids(t)
    if repeating:
        checks = checks.unionByName(cs.check_primary_key(t, repeating))
    findings = checks.limit(10).collect()
    if findings:
        raise InvalidDataset(run, findings)
    mark_complete(spark, run, list(tables))
    return written


def generate_shop_from_seeds(
    spark: SparkSession,
    seed_paths: dict[str, str],
    out_folder: str,
    n_customers: int,
    n_orders: int,
    n_items: int,
    avg_units: int = 5,
    seed: int = b.DEFAULT_SEED,
    as_of: dt.datetime = b.AS_OF,
) -> dict[str, DataFrame]:
    """Install a shop from its seed files, fill every business table from the staged seeds, and keep
    all tables or none.

    The install and the shop are separate runs under ``out_folder``: ``install`` holds the staged
    seeds, ``shop`` the generated tables.  Returns the tables as stored."""
    installed, _ = install_shop_dataset(spark, seed_paths, f"{out_folder.rstrip('/')}/install")
    tables = build_dataset(installed_shop(spark, installed), n_customers, n_orders, n_items, avg_units, seed, as_of)
    return keep_valid_dataset(spark, tables, f"{out_folder.rstrip('/')}/shop")


def order_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per order of a generated shop: who ordered, where it goes, and how much it holds."""
    lines = tables["order_item"].groupBy("placed_order_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("price").cast("decimal(20,2)").alias("value"),
    )
    orders = tables["placed_order"].select(
        F.col("id").alias("placed_order_id"), "customer_id", F.col("delivery_city_id").alias("city_id"), "time_placed"
    )
    people = tables["shopper"].select(F.col("id").alias("customer_id"), "first_name", "last_name", "contact_phone")
    cities = tables["city"].select(F.col("id").alias("city_id"), "city_name")
    return orders.join(lines, "placed_order_id").join(people, "customer_id").join(cities, "city_id").select(
        "placed_order_id", "customer_id", "first_name", "last_name", "contact_phone", "city_name", "time_placed",
        "lines", "units", "value",
    )


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per generated table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """A dataset as large as the one in ``folder`` (as many customers, orders and items, five
    units per order on average), generated from its vocabularies and kept under the
    checkpoint folder; rows per table."""
    t = ShopTables(spark, folder)
    tables = build_dataset(
        t, t["shopper"].count(), t["placed_order"].count(), t["item"].count(), 5
    )
    return dataset_summary(keep_dataset(spark, tables, f"{checkpoint_dir(spark)}/built-dataset"))


def append_dataset_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset of ``folder`` with a run a tenth of its size appended; rows per table.  The new rows
    are kept under the checkpoint folder, the old ones stay where they are."""
    t = ShopTables(spark, folder)
    new = further_rows(
        t,
        max(1, t["shopper"].count() // 10),
        max(1, t["placed_order"].count() // 10),
        max(1, t["item"].count() // 10),
        5,
    )
    stored = {table: [table_path(folder, table)] for table in schema.TABLES}
    return dataset_summary(keep_appended(spark, stored, new, f"{checkpoint_dir(spark)}/appended-dataset"))
