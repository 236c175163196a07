"""The installer's run: declare the business schema, stage the seed files, and fill the
cities and the status catalog, ready for generation.

Seed files are header CSV files: ``census`` (city, population, postal code), ``first_names``,
``surnames`` (name, count), ``streets``, ``phones``, ``products`` (name, unit, metric) and
``brands`` (``~``-separated).  A missing seed file stops the run with an error before anything
is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.sources.provision import status_catalog_rows
from shopflow.sources.runs import mark_complete, new_run_folder
from shopflow.sources.seeds import load_seed_file
from shopflow.sources.tables import ShopTables, table_path

# Seed file kind -> staging table it fills.
STAGING_TABLES = {
    "census": "city_aux",
    "first_names": "first_name",
    "surnames": "last_name",
    "streets": "street_aux",
    "products": "item_aux",
    "brands": "brand_aux",
    "phones": "phone_number_aux",
}


class MissingSeedFile(FileNotFoundError):
    pass


def _stage_all(spark: SparkSession, seed_paths: dict[str, str]) -> dict[str, DataFrame]:
    missing = [k for k in STAGING_TABLES if k not in seed_paths]
    if missing:
        raise MissingSeedFile(f"seed files not given: {', '.join(missing)}")
    staged = {}
    for kind, path in seed_paths.items():
        try:
            df = load_seed_file(spark, path, kind)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise MissingSeedFile(f"seed file {kind} missing: {path}") from exc
            raise
        staged[STAGING_TABLES[kind]] = df
    return staged


def install_shop_dataset(
    spark: SparkSession, seed_paths: dict[str, str], out_folder: str
) -> tuple[str, DataFrame]:
    """Write into a new run folder of ``out_folder``: every business table empty under its
    schema except ``city`` (one row per census line, ids 1.. in file order, names and postal
    codes copied without deduplication) and ``status_catalog`` (its four statuses), plus one
    staging table per seed file; then the completion marker.  Returns the run folder and the
    rows of every business and staging table."""
    staged = _stage_all(spark, seed_paths)
    run = new_run_folder(out_folder)
    for table, df in staged.items():
        df.write.parquet(f"{run}/staging/{table}")
    census = spark.read.parquet(f"{run}/staging/city_aux")
    for table in schema.TABLES:
        if table == "city":
            df = census.select(
                F.col("line").cast("long").alias("id"),
                F.col("city").alias("city_name"),
                F.col("zips").alias("postal_code"),
            )
        elif table == "status_catalog":
            df = status_catalog_rows(spark)
        else:
            df = spark.createDataFrame([], schema.struct_type(table))
        df.write.parquet(table_path(run, table))
    mark_complete(spark, run, list(schema.TABLES) + list(staged))
    counts = [
        spark.read.parquet(table_path(run, t)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in schema.TABLES
    ] + [
        spark.read.parquet(f"{run}/staging/{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in staged
    ]
    return run, reduce(lambda a, b: a.unionByName(b), counts)


def installed_shop(spark: SparkSession, run: str) -> ShopTables:
    """The tables of the installed run folder ``run`` together with its staged seeds, from which
    the generators then take names, streets, phones, products, brands and city weights."""
    return ShopTables(
        spark, run, {table: spark.read.parquet(f"{run}/staging/{table}") for table in STAGING_TABLES.values()}
    )
