"""Declaring the business schema and starting a dataset with empty tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import schema
from shopflow.session import checkpoint_dir
from shopflow.sources.runs import mark_complete, new_run_folder
from shopflow.sources.tables import ShopTables, table_path


def schema_description(t: ShopTables) -> DataFrame:
    """One row per column of every business table, in stored order: table_name, position
    (from 1), column_name, data_type (the Spark type as stored) and required (declared NOT
    NULL).  Only the table schemas are read, never their rows."""
    rows = []
    for table, declared in schema.TABLES.items():
        required = {c.name for c in declared if c.required}
        for pos, field in enumerate(t.raw(table).schema.fields, start=1):
            rows.append((table, pos, field.name, field.dataType.simpleString(), field.name in required))
    return t.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, required boolean"
    )


def status_catalog_rows(spark: SparkSession) -> DataFrame:
    """The four order statuses with ids 1 to 4."""
    return spark.createDataFrame(
        list(enumerate(schema.STATUS_NAMES, start=1)), schema.struct_type("status_catalog")
    )


def provision_business_schema(spark: SparkSession, out_folder: str) -> str:
    """Write every business table empty under its declared schema, and the status catalog
    with its four rows, into a new run folder of ``out_folder``; returns the run folder."""
    run = new_run_folder(out_folder)
    for table in schema.TABLES:
        if table == "status_catalog":
            df = status_catalog_rows(spark)
        else:
            df = spark.createDataFrame([], schema.struct_type(table))
        df.write.parquet(table_path(run, table))
    mark_complete(spark, run, list(schema.TABLES))
    return run


def provision_business_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start a new shop: write every table empty into a run folder on the shared storage, and
    describe the schema as the tables of ``folder`` have it."""
    provision_business_schema(spark, f"{checkpoint_dir(spark)}/shop-schema")
    return schema_description(ShopTables(spark, folder))


def required_flags() -> list[tuple[str, str]]:
    return [(t, c.name) for t, cols in schema.TABLES.items() for c in cols if c.required]

