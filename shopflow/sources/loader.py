"""Loading raw business tables under the declared schema, with a quarantine.

A row is accepted when its id is not NULL, its required columns are filled, its text fits the
declared lengths and its decimals their types, and every non-NULL reference names an accepted
parent row.  Of rows repeated with one id, the first copy in file order is screened and later
copies are rejected.  Tables are screened parents first, so a rejected parent rejects its
children, and theirs, in one pass.  Accepted rows, the quarantine (table, id, reason) and a
completion marker are written into a new run folder; readers use the newest complete run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.session import checkpoint_dir
from shopflow.sources.runs import mark_complete, new_run_folder
from shopflow.sources.tables import ShopTables, table_path

QUARANTINE = "_quarantine"


def _row_problems(table: str) -> list:
    """Reasons a row fails on its own, as NULL-or-text columns."""
    checks = [F.when(F.col("id").isNull(), F.lit("null_id"))]
    for c in schema.TABLES[table]:
        if c.required and c.name != "id":
            checks.append(F.when(F.col(c.name).isNull(), F.lit(f"not_null:{c.name}")))
        if c.max_length:
            checks.append(F.when(F.length(c.name) > c.max_length, F.lit(f"type_bounds:{c.name}")))
        if c.dtype.typeName() == "decimal":
            checks.append(
                F.when(
                    F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.dtype).isNull(),
                    F.lit(f"type_bounds:{c.name}"),
                )
            )
    return checks


def screen_table(t: ShopTables, table: str, accepted_ids: dict[str, DataFrame]) -> DataFrame:
    """Every row stored in the files of ``table`` with ``_reason``: NULL when accepted, else why
    not.  ``accepted_ids`` holds the accepted ids of its parent tables.  A row's place is its file
    and its number there, which every scan gives alike however the files are split."""
    cols = [c.name for c in schema.TABLES[table]]
    raw = t.raw(table).select(
        *cols, F.struct("_metadata.file_path", "_metadata.row_index").alias("_order")
    )
    first = raw.groupBy("id").agg(F.min("_order").alias("_first"))
    df = raw.join(first, "id", "left").withColumn(
        "_dup", F.col("id").isNotNull() & (F.col("_order") != F.col("_first"))
    )
    df = df.withColumn(
        "_reason", F.coalesce(F.when(F.col("_dup"), F.lit("duplicate")), *_row_problems(table))
    )
    for child, column, parent in schema.REFERENCES:
        if child != table:
            continue
        ok = accepted_ids[parent].select(
            F.col("id").alias(f"_ok_{column}"), F.lit(True).alias(f"_has_{column}")
        )
        df = df.join(ok, df[column] == ok[f"_ok_{column}"], "left").withColumn(
            "_reason",
            F.coalesce(
                F.col("_reason"),
                F.when(
                    F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(),
                    F.lit(f"foreign_key:{column}"),
                ),
            ),
        ).drop(f"_ok_{column}", f"_has_{column}")
    return df.drop("_first", "_dup", "_order")


def screen_tables(t: ShopTables) -> dict[str, DataFrame]:
    """Every table screened, parents first (lazily; nothing is written)."""
    screened: dict[str, DataFrame] = {}
    accepted: dict[str, DataFrame] = {}
    for table in schema.TABLES:
        screened[table] = screen_table(t, table, accepted)
        accepted[table] = screened[table].where(F.col("_reason").isNull()).select("id")
    return screened


def load_summary(screened: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read, accepted and rejected."""
    frames = [
        df.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count(F.when(F.col("_reason").isNull(), 1)).alias("accepted"),
            F.count(F.col("_reason")).alias("rejected"),
        ).select(F.lit(table).alias("table_name"), "rows_in", "accepted", "rejected")
        for table, df in screened.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_business_tables(t: ShopTables, out_folder: str) -> tuple[str, DataFrame]:
    """Screen every table parents first and write, into a new run folder under
    ``out_folder``: the screened rows, the accepted rows under the declared schema, the
    quarantine (table_name, id, reason), and last the completion marker.  Children are screened
    against the parents' written accepted ids, which also keeps each table's plan short.
    Returns the run folder and the per-table summary."""
    spark = t.spark
    run = new_run_folder(out_folder)
    accepted: dict[str, DataFrame] = {}
    screened: dict[str, DataFrame] = {}
    for table in schema.TABLES:
        path = f"{run}/_screened/{table}"
        screen_table(t, table, accepted).write.parquet(path)
        screened[table] = spark.read.parquet(path)
        cols = [F.col(c.name).cast(c.dtype).alias(c.name) for c in schema.TABLES[table]]
        screened[table].where(F.col("_reason").isNull()).select(*cols).write.parquet(
            table_path(run, table)
        )
        accepted[table] = spark.read.parquet(table_path(run, table)).select("id")
    reduce(
        lambda a, b: a.unionByName(b),
        [
            df.where(F.col("_reason").isNotNull()).select(
                F.lit(table).alias("table_name"),
                F.col("id").cast("long").alias("id"),
                F.col("_reason").alias("reason"),
            )
            for table, df in screened.items()
        ],
    ).write.parquet(f"{run}/{QUARANTINE}")
    mark_complete(spark, run, list(schema.TABLES))
    return run, load_summary(screened)


def load_business_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables of ``folder`` into a run folder on the shared storage, rejected rows into
    its quarantine, and count the rows read, accepted and rejected per table."""
    return load_business_tables(ShopTables(spark, folder), f"{checkpoint_dir(spark)}/shop-load")[1]


# The same answers stated in SQL (DuckDB dialect) over the business tables registered as views under their
# names, spelled out per table from the declared schema: the per-table counts of the load.


def _load_summary_sql() -> str:
    ctes, selects = [], []
    for table, cols in schema.TABLES.items():
        cases = ["WHEN id IS NOT NULL AND rn > 1 THEN 'duplicate'", "WHEN id IS NULL THEN 'null_id'"]
        for c in cols:
            if c.required and c.name != "id":
                cases.append(f"WHEN {c.name} IS NULL THEN 'not_null'")
            if c.max_length:
                cases.append(f"WHEN length({c.name}) > {c.max_length} THEN 'type_bounds'")
            if c.dtype.typeName() == "decimal":
                cases.append(
                    f"WHEN {c.name} IS NOT NULL AND TRY_CAST({c.name} AS "
                    f"DECIMAL({c.dtype.precision},{c.dtype.scale})) IS NULL THEN 'type_bounds'"
                )
        for child, column, parent in schema.REFERENCES:
            if child == table:
                cases.append(
                    f"WHEN {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM a_{parent}) "
                    f"THEN 'foreign_key'"
                )
        ctes.append(
            f"j_{table} AS (SELECT CASE {' '.join(cases)} END AS reason, id FROM "
            f"(SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM {table}))"
        )
        ctes.append(f"a_{table} AS (SELECT id FROM j_{table} WHERE reason IS NULL)")
        selects.append(
            f"SELECT '{table}' AS table_name, COUNT(*) AS rows_in, "
            f"COUNT(*) FILTER (WHERE reason IS NULL) AS accepted, COUNT(reason) AS rejected "
            f"FROM j_{table}"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


LOAD_BUSINESS_TABLES_SQL = _load_summary_sql()
