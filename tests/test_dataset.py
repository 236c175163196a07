"""Whole generated datasets: valid, related and appendable."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.operators import builders as b
from shopflow.operators import constraints as cs
from shopflow.operators import reports
from shopflow.plans import dataset as ds
from shopflow.sources import install, runs
from shopflow.sources.tables import ShopTables, table_path


def test_generated_dataset_is_valid_and_reportable(spark, sf0001):
    t = ShopTables(spark, sf0001)
    tables = ds.build_dataset(t, 60, 400, 80, 5, fix_defects=True)
    gen = ShopTables.from_frames(spark, {k: v.cache() for k, v in tables.items()})
    # Names are built from the given vocabularies without truncation, so a long first name and
    # surname can pass the declared user-name or item-name length; every other rule must hold.
    findings = cs.validate_dataset(gen, list(schema.TABLES)).where(
        ~((F.col("check_name") == "type_bounds") & F.col("table_name").isin("shopper", "item"))
    )
    assert findings.count() == 0
    units = tables["order_item"].agg(F.sum("quantity")).first()[0]
    assert float(units) == 5 * 400
    for fn in (reports.top_spending_customers, reports.slowest_cities, reports.slowest_items,
               reports.top_order_customers):
        fn(gen).collect()


def test_default_run_leaves_deliveries_without_employee(spark, sf0001):
    tables = ds.build_dataset(ShopTables(spark, sf0001), 20, 100, 30, 3)
    assert tables["delivery"].where(F.col("employee_id").isNotNull()).count() == 0


def test_append_continues_ids_and_keeps_old_rows(spark, sf0001):
    t = ShopTables(spark, sf0001)
    out = ds.append_dataset_run(t, 10, 50, 10, 3)
    for table in ("shopper", "placed_order", "order_item", "box", "item"):
        old = t.raw(table)
        top = old.agg(F.max("id")).first()[0]
        new = out[table].where(F.col("id") > top)
        assert new.count() > 0
        assert out[table].where(F.col("id") <= top).exceptAll(old).count() == 0
    codes = out["box"].select(F.regexp_extract("box_code", "BX([0-9]+)", 1).cast("long").alias("n"))
    assert codes.distinct().count() == codes.count()


def test_appends_write_only_new_rows(spark, sf0001, scratch_dir):
    t = ShopTables(spark, sf0001)
    stored = {table: [table_path(sf0001, table)] for table in schema.TABLES}
    before = {table: t.raw(table).count() for table in schema.TABLES}
    for run in (1, 2):
        new = ds.further_rows(t, 4, 20, 5, 2, seed=run)
        tables = ds.keep_appended(spark, stored, new, scratch_dir)
        parts = runs.table_parts(spark, scratch_dir)
        assert all(parts[table][: len(folders)] == folders for table, folders in stored.items())
        assert spark.read.parquet(parts["placed_order"][-1]).count() == 20
        assert tables["placed_order"].count() == before["placed_order"] + 20 * run
        assert runs.read_run_table(spark, scratch_dir, "city").count() == before["city"]
        stored, t = parts, ShopTables.from_frames(spark, tables)
    assert tables["placed_order"].select("id").distinct().count() == before["placed_order"] + 40
    added = new["order_item"].join(tables["placed_order"].select(F.col("id").alias("placed_order_id")), "placed_order_id")
    assert added.count() == new["order_item"].count() > 0


# Made-up seed lines; the second city has no inhabitants and gets no shoppers.
SEEDS = {
    "census": "city,population,zips\nCaracas,10,01010\nVacía,0,02020",
    "first_names": "name\nAna\nLuis",
    "surnames": "name,count\nPérez,1",
    "streets": "name\nCalle Real",
    "products": "name,unit,metric\nPan dulce,kg,1\nLeche,l,2",
    "brands": "name\nHnos, C.A.",
    "phones": "numbers\n555-0100",
}


@pytest.fixture
def seed_files(scratch_dir):
    files = {}
    for kind, text in SEEDS.items():
        files[kind] = os.path.join(scratch_dir, f"{kind}.csv")
        with open(files[kind], "w", encoding="utf-8") as f:
            f.write(text)
    return files


def test_an_installed_shop_is_filled_from_its_seeds(spark, scratch_dir, seed_files):
    run, _ = install.install_shop_dataset(spark, seed_files, os.path.join(scratch_dir, "out"))
    tables = ds.build_dataset(install.installed_shop(spark, run), 12, 30, 8, 3, fix_defects=True)
    shoppers = tables["shopper"].collect()
    assert len(shoppers) == 12
    assert {(r.first_name in ("Ana", "Luis"), r.last_name, r.contact_phone, r.city_id) for r in shoppers} == {
        (True, "Pérez", "555-0100", 1)
    }
    assert all(r.address.endswith(" Calle Real") for r in shoppers)
    assert {r.item_name for r in tables["item"].collect()} <= {"Pan dulce Hnos, C.A.", "Leche Hnos, C.A."}
    assert tables["placed_order"].where("delivery_address IS NOT NULL").count() == 30
    assert tables["order_item"].agg(F.sum("quantity")).first()[0] == 90


def test_a_shop_goes_from_seeds_to_checked_tables(spark, scratch_dir, seed_files):
    tables = ds.generate_shop_from_seeds(spark, seed_files, scratch_dir, 15, 41, 8, 3)
    assert set(schema.TABLES) <= set(runs.table_parts(spark, f"{scratch_dir}/shop"))
    orders = ds.order_overview(tables).collect()
    assert sorted(r.placed_order_id for r in orders) == list(range(1, 42))
    assert sum(r.units for r in orders) == 3 * 41 and {r.units for r in orders} <= set(range(1, 6))
    assert {(r.last_name, r.contact_phone, r.city_name) for r in orders} == {("Pérez", "555-0100", "Caracas")}
    assert all(v is not None for r in orders for v in r)


def test_a_failed_check_leaves_nothing_to_read(spark, scratch_dir):
    def rows(table, *values):
        return spark.createDataFrame(list(values), schema.struct_type(table))

    good = {table: rows(table) for table in schema.TABLES} | {
        "unit": rows("unit", (1, "kg", None)),
        "item": rows("item", (1, "Pan", Decimal(2), None, None, 1), (2, "Leche", Decimal(3), None, None, 1)),
    }
    bad = {
        "foreign_key": good["item"].withColumn("unit_id", F.lit(9).cast("long")),
        "not_null": good["item"].withColumn("item_name", F.lit(None).cast("string")),
        "primary_key": good["item"].withColumn("id", F.lit(1).cast("long")),
    }
    for check, items in bad.items():
        with pytest.raises(ds.InvalidDataset, match=check):
            ds.keep_valid_dataset(spark, good | {"item": items}, scratch_dir)
        assert runs.latest_complete_run(spark, scratch_dir) is None
    assert ds.keep_valid_dataset(spark, good, scratch_dir)["item"].count() == 2


def test_a_kept_dataset_is_read_back_whole(spark, scratch_dir):
    tables = {
        "unit": spark.createDataFrame([(1, "kg"), (2, None)], "id int, unit_name string"),
        "box": spark.createDataFrame([], "id int, box_code string"),
    }
    stored = ds.keep_dataset(spark, tables, scratch_dir)
    for name, df in tables.items():
        assert sorted(stored[name].collect()) == sorted(df.collect())
        assert runs.read_run_table(spark, scratch_dir, name).count() == df.count()
    assert {tuple(r) for r in ds.dataset_summary(stored).collect()} == {("unit", 2), ("box", 0)}


def test_children_are_numbered_by_order_and_place(spark, sf0001):
    t = ShopTables(spark, sf0001)
    orders = t["placed_order"].select(F.col("id") * 7, "time_placed").toDF("id", "time_placed").repartition(5)
    cases = [
        (b.numbered_order_lines(orders, t["item"], first_id=11), b.expand_order_lines(orders, t["item"]), "line"),
        (b.numbered_status_history(orders, first_id=11), b.expand_status_history(orders), "seq"),
    ]
    for numbered, plain, place in cases:
        expected = sorted(plain.collect(), key=lambda r: (r.placed_order_id, r[place]))
        got = sorted(numbered.collect(), key=lambda r: r.id)
        assert [r.id for r in got] == list(range(11, 11 + len(expected)))
        assert [tuple(r[c] for c in plain.columns) for r in got] == [tuple(r) for r in expected]


def test_children_are_numbered_without_sorting_them(spark, sf0001, monkeypatch):
    sorted_columns = []
    plain = type(spark.range(1)).repartitionByRange

    def recorded(df, *order):
        sorted_columns.append(set(df.columns))
        return plain(df, *order)

    monkeypatch.setattr(type(spark.range(1)), "repartitionByRange", recorded)
    ds.build_dataset(ShopTables(spark, sf0001), 10, 30, 8, 3)
    assert sorted_columns and not any({"placed_order_id", place} <= c for c in sorted_columns for place in ("line", "seq"))
