"""Schema provisioning, seed CSV loading, the installer and the quarantining loader."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.sources import install, loader, provision, runs, seeds
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_schema_description_lists_stored_columns(spark, sf001):
    df = provision.provision_business_schema_job(spark, sf001).toPandas()
    assert len(df) == sum(len(c) for c in schema.TABLES.values())
    item = df[df.table_name == "item"].sort_values("position")
    assert list(item.column_name) == ["id", "item_name", "price", "item_photo", "description", "unit_id"]
    assert list(item.data_type) == ["bigint", "string", "decimal(10,2)", "string", "string", "bigint"]
    assert list(item.required) == [True, True, True, False, False, True]


def test_provision_writes_empty_tables_and_catalog(spark, scratch_dir):
    run = provision.provision_business_schema(spark, scratch_dir)
    assert runs.latest_complete_run(spark, scratch_dir) == run
    assert spark.read.parquet(f"{run}/placed_order.parquet").count() == 0
    cat = runs.read_run_table(spark, scratch_dir, "status_catalog").orderBy("id").collect()
    assert [(r.id, r.status_name) for r in cat] == list(enumerate(schema.STATUS_NAMES, start=1))


def test_seed_csv_traps(spark, scratch_dir):
    # Made-up seed lines: a quoted header, inner quotes, a quoted empty field, an unquoted
    # empty field, multi-byte text, a repeated line and no newline at the end.
    products = _write(
        os.path.join(scratch_dir, "products.csv"),
        '"name","unit","metric"\n"Pan ""dulce""","kg",1\n"Ñame","",2\n"Ñame","",2\n"Té ☕",,3',
    )
    brands = _write(os.path.join(scratch_dir, "brands.csv"), "name\nHnos, C.A.\nD'Razrez\nD'Razrez")
    phones = _write(os.path.join(scratch_dir, "phones.csv"), "numbers\n+0 513-808-2197")
    df = seeds.load_vocabulary_files(spark, {"products": products, "brands": brands, "phones": phones})
    rows = {(r.file, r.line): (r.name, r.unit, r.metric) for r in df.collect()}
    assert rows[("products", 1)] == ('Pan "dulce"', "kg", "1")
    assert rows[("products", 2)] == ("Ñame", "", "2")
    assert rows[("products", 3)] == ("Ñame", "", "2")
    assert rows[("products", 4)] == ("Té ☕", None, "3")
    assert rows[("brands", 1)] == ("Hnos, C.A.", None, None)
    assert rows[("brands", 3)] == ("D'Razrez", None, None)
    assert rows[("phones", 1)] == ("+0 513-808-2197", None, None)


def test_blank_seed_lines_keep_their_place(spark, scratch_dir):
    # Made-up phone numbers; the second file continues the first and has its own header.
    folder = os.path.join(scratch_dir, "phones")
    os.mkdir(folder)
    _write(os.path.join(folder, "a.csv"), "numbers\n111\n\n333\n")
    _write(os.path.join(folder, "b.csv"), 'numbers\n""\n  \n444')
    df = seeds.load_seed_file(spark, folder, "phones")
    got = [(r.line, r.number) for r in df.orderBy("line").collect()]
    assert got == [(1, "111"), (2, ""), (3, "333"), (4, ""), (5, "  "), (6, "444")]
    products = _write(os.path.join(scratch_dir, "p.csv"), "name,unit,metric\na,kg,1\n\nb,kg,2")
    with pytest.raises(Exception):
        seeds.load_seed_file(spark, products, "products").collect()


def test_first_copy_in_file_order_is_the_one_judged(spark, scratch_dir):
    # The later file is larger, so its partitions are read first.
    folder = os.path.join(scratch_dir, "shop")
    columns = "id long, unit_name string, unit_short string"
    rows = [(7, "first", "a"), (7, "second", "b")]
    later = [(7, "third", "c")] + [(i, f"u{i}", "u") for i in range(100, 3000)]
    for name, part in (("a", rows), ("b", later)):
        spark.createDataFrame(part, columns).coalesce(1).write.parquet(f"{folder}/unit.parquet/{name}")
    frame = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/unit.parquet")
    screened = loader.screen_table(ShopTables.from_frames(spark, {"unit": frame}), "unit", {})
    got = {r.unit_name: r._reason for r in screened.where("id = 7").collect()}
    assert got == {"first": None, "second": "duplicate", "third": "duplicate"}


def test_seed_csv_fails_on_malformed_line(spark, scratch_dir):
    bad = _write(os.path.join(scratch_dir, "bad.csv"), '"name","unit","metric"\n"a","kg",notanumber')
    with pytest.raises(Exception):
        seeds.load_seed_file(spark, bad, "products").collect()


def test_installer_fills_city_and_catalog(spark, scratch_dir):
    files = {
        "census": _write(os.path.join(scratch_dir, "c.csv"), 'city,population,zips\n"Caracas",10,"01010"\n"Caracas",3,"01 020"'),
        "first_names": _write(os.path.join(scratch_dir, "f.csv"), "name\nAna\nLuis"),
        "surnames": _write(os.path.join(scratch_dir, "s.csv"), "name,count\nPérez,1"),
        "streets": _write(os.path.join(scratch_dir, "st.csv"), "name\nCalle Real"),
        "products": _write(os.path.join(scratch_dir, "p.csv"), '"name","unit","metric"\n"Pan","kg",1'),
        "brands": _write(os.path.join(scratch_dir, "b.csv"), "name\nX"),
        "phones": _write(os.path.join(scratch_dir, "ph.csv"), "numbers\n1"),
    }
    run, summary = install.install_shop_dataset(spark, files, os.path.join(scratch_dir, "out"))
    counts = dict(summary.toPandas().values.tolist())
    assert counts["city"] == 2 and counts["status_catalog"] == 4 and counts["placed_order"] == 0
    assert counts["first_name"] == 2 and counts["city_aux"] == 2
    cities = spark.read.parquet(f"{run}/city.parquet").orderBy("id").collect()
    assert [(c.id, c.city_name, c.postal_code) for c in cities] == [(1, "Caracas", "01010"), (2, "Caracas", "01 020")]


def test_installer_stops_on_missing_seed(spark, scratch_dir):
    files = {k: os.path.join(scratch_dir, f"{k}.csv") for k in install.STAGING_TABLES}
    with pytest.raises(install.MissingSeedFile):
        install.install_shop_dataset(spark, files, os.path.join(scratch_dir, "out"))
    assert runs.latest_complete_run(spark, os.path.join(scratch_dir, "out")) is None


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_load_summary_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(loader.load_business_tables_job(spark, folder), loader.LOAD_BUSINESS_TABLES_SQL, folder)


def test_load_writes_accepted_quarantine_and_marker(spark, odd_dir, scratch_dir):
    t = ShopTables(spark, odd_dir)
    run, summary = loader.load_business_tables(t, scratch_dir)
    s = {r.table_name: r for r in summary.collect()}
    q = spark.read.parquet(f"{run}/{loader.QUARANTINE}")
    for table, r in s.items():
        assert r.rows_in == r.accepted + r.rejected
        assert spark.read.parquet(f"{run}/{table}.parquet").count() == r.accepted
        assert q.where(F.col("table_name") == table).count() == r.rejected
    # A second run writes a new complete run with the same tables and no doubled rows.
    run2, _ = loader.load_business_tables(t, scratch_dir)
    assert runs.latest_complete_run(spark, scratch_dir) == run2
    assert spark.read.parquet(f"{run2}/order_item.parquet").count() == s["order_item"].accepted
