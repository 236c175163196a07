"""Integrity checks of the business tables, run as distributed jobs.

Spark's file tables do not enforce primary keys, foreign keys or NOT NULL, so each declared
constraint of :mod:`shopflow.schema` becomes a job that returns the offending rows as
``(table_name, check_name, column_name, row_id, detail)``.  An empty result means the tables
hold the constraint.  :func:`validate_dataset` runs all four; :func:`write_if_valid` writes a
dataset only when nothing is found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.sources.tables import ShopTables, table_job, table_path

CHECK_COLUMNS = ["table_name", "check_name", "column_name", "row_id", "detail"]


_FINDING_SCHEMA = "table_name string, check_name string, column_name string, row_id bigint, detail string"


def _union(frames: list[DataFrame], spark: SparkSession | None = None) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], _FINDING_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), frames)


def _finding(table: str, check: str, column, row_id, detail) -> list:
    return [
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        (F.lit(column) if isinstance(column, str) else column).alias("column_name"),
        row_id.cast("long").alias("row_id"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    ]


def _row_checks(table: str, kinds: tuple[str, ...]) -> list:
    """Per-row findings of ``table`` as NULL-or-struct(check, column, detail) expressions."""
    out = []
    if "not_null" in kinds:
        for c in schema.required_columns(table):
            out.append(
                F.when(
                    F.col(c).isNull(),
                    F.struct(F.lit("not_null").alias("k"), F.lit(c).alias("c"), F.lit(None).cast("string").alias("d")),
                )
            )
    if "type_bounds" in kinds:
        for name, limit in schema.bounded_text_columns(table):
            n = F.length(F.col(name))
            out.append(
                F.when(
                    n > limit,
                    F.struct(
                        F.lit("type_bounds").alias("k"),
                        F.lit(name).alias("c"),
                        F.concat(F.lit("length="), n.cast("string"), F.lit(f" limit={limit}")).alias("d"),
                    ),
                )
            )
        for name, dtype in schema.decimal_columns(table):
            c = F.col(name)
            out.append(
                F.when(
                    c.isNotNull() & c.try_cast(dtype).isNull(),
                    F.struct(
                        F.lit("type_bounds").alias("k"),
                        F.lit(name).alias("c"),
                        F.concat(F.lit("value="), c.cast("string")).alias("d"),
                    ),
                )
            )
    return out


def _row_findings(t: ShopTables, tables: list[str] | None, kinds: tuple[str, ...]) -> DataFrame:
    """Row-level checks (``not_null``, ``type_bounds``) of every table in one scan per table:
    all tested columns are evaluated together and only failing (row, column) pairs are
    exploded; repeated rows with one id give one finding."""
    frames = []
    for table in tables or list(schema.TABLES):
        checks = _row_checks(table, kinds)
        if not checks:
            continue
        failing = t.raw(table).where(F.coalesce(*checks, F.lit(None)).isNotNull())
        found = failing.select("id", F.explode(F.array_compact(F.array(*checks))).alias("_f"))
        frames.append(
            found.select(
                F.lit(table).alias("table_name"),
                F.col("_f.k").alias("check_name"),
                F.col("_f.c").alias("column_name"),
                F.col("id").cast("long").alias("row_id"),
                F.col("_f.d").alias("detail"),
            ).distinct()
        )
    return _union(frames, t.spark)


def check_not_null(t: ShopTables, tables: list[str] | None = None) -> DataFrame:
    """Rows whose required columns are NULL: one row per table, column and row id (repeated
    rows with the same id give one row; a NULL id gives row_id NULL)."""
    return _row_findings(t, tables, ("not_null",))


def check_primary_key(t: ShopTables, tables: list[str] | None = None) -> DataFrame:
    """Ids on two or more rows (detail ``copies=N identical=true|false``) and rows with a NULL
    id (detail ``null``, one row each)."""
    frames = []
    for table in tables or list(schema.TABLES):
        df = t.raw(table)
        cols = [c.name for c in schema.TABLES[table]]
        repeated = (
            df.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
        )
        # Only rows of repeated ids are compared column by column.
        variants = (
            df.join(repeated.select("id"), "id", "left_semi")
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("variants"))
        )
        dup = repeated.join(variants, "id").select(
            *_finding(
                table,
                "primary_key",
                "id",
                F.col("id"),
                F.concat(
                    F.lit("copies="),
                    F.col("copies").cast("string"),
                    F.lit(" identical="),
                    F.when(F.col("variants") == 1, "true").otherwise("false"),
                ),
            )
        )
        nulls = df.where(F.col("id").isNull()).select(
            *_finding(table, "primary_key", "id", F.lit(None), F.lit("null"))
        )
        frames += [dup, nulls]
    return _union(frames)


def tables_with_bad_ids(t: ShopTables, tables: list[str] | None = None) -> list[str]:
    """The tables for which :func:`check_primary_key` has findings.  Only ids are read and compared, so
    a dataset without any is tested sooner."""
    frames = []
    for table in tables or list(schema.TABLES):
        ids = t.raw(table).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
        frames.append(ids.where(F.col("id").isNull() | (F.col("_n") > 1)).select(F.lit(table).alias("table_name")))
    return sorted(r.table_name for r in _union(frames).distinct().collect())


def check_foreign_key(t: ShopTables, tables: list[str] | None = None) -> DataFrame:
    """Non-NULL references that match no parent id: one row per child table, column and child
    row id; detail is the missing value."""
    wanted = set(tables or schema.TABLES)
    frames = []
    for child, column, parent in schema.REFERENCES:
        if child not in wanted or parent not in wanted:
            continue
        parents = t.raw(parent).select(F.col("id").alias("_parent")).where(
            F.col("_parent").isNotNull()
        )
        refs = t.raw(child).select("id", F.col(column).alias("_ref")).where(
            F.col("_ref").isNotNull()
        )
        orphans = refs.join(parents, refs["_ref"] == parents["_parent"], "left_anti")
        frames.append(
            orphans.select(
                *_finding(child, "foreign_key", column, F.col("id"), F.col("_ref").cast("string"))
            ).distinct()
        )
    return _union(frames, t.spark)


def check_type_bounds(t: ShopTables, tables: list[str] | None = None) -> DataFrame:
    """Text longer than its declared length in characters (detail ``length=L limit=N``) and
    numbers that do not fit their declared decimal type (detail ``value=V``)."""
    return _row_findings(t, tables, ("type_bounds",))


def validate_dataset(t: ShopTables, tables: list[str] | None = None) -> DataFrame:
    """Every constraint violation of the dataset, from all four checks; the two row-level
    checks share one scan per table."""
    return _union(
        [
            _row_findings(t, tables, ("not_null", "type_bounds")),
            check_primary_key(t, tables),
            check_foreign_key(t, tables),
        ]
    )


def write_if_valid(t: ShopTables, out_folder: str, tables: list[str] | None = None) -> DataFrame:
    """Validate, and only when nothing is found write every table to ``out_folder`` under its
    declared schema.  Returns the findings (empty when the tables were written)."""
    findings = validate_dataset(t, tables)
    if findings.limit(1).count() > 0:
        return findings
    for table in tables or list(schema.TABLES):
        cols = [F.col(c.name).cast(c.dtype) for c in schema.TABLES[table]]
        t.raw(table).select(*cols).write.mode("overwrite").parquet(table_path(out_folder, table))
    return findings


_job = table_job


check_not_null_job = _job(check_not_null)
check_primary_key_job = _job(check_primary_key)
check_foreign_key_job = _job(check_foreign_key)
check_type_bounds_job = _job(check_type_bounds)
validate_dataset_job = _job(validate_dataset)


# The same answers stated in SQL (DuckDB dialect) over the business tables registered as views under their
# names.  The statements are spelled out per table from the declared schema; tests compare each
# check with its statement.


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = []
    for table in schema.TABLES:
        for col in schema.required_columns(table):
            parts.append(
                f"SELECT DISTINCT '{table}' AS table_name, 'not_null' AS check_name, "
                f"'{col}' AS column_name, id AS row_id, CAST(NULL AS VARCHAR) AS detail "
                f"FROM {table} WHERE {col} IS NULL"
            )
    return _sql_union(parts)


def _primary_key_sql() -> str:
    parts = []
    for table in schema.TABLES:
        parts.append(
            f"SELECT '{table}' AS table_name, 'primary_key' AS check_name, 'id' AS column_name, "
            f"id AS row_id, 'copies=' || COUNT(*) || ' identical=' || "
            f"CASE WHEN COUNT(DISTINCT {table}) = 1 THEN 'true' ELSE 'false' END AS detail "
            f"FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2"
        )
        parts.append(
            f"SELECT '{table}', 'primary_key', 'id', CAST(NULL AS BIGINT), 'null' "
            f"FROM {table} WHERE id IS NULL"
        )
    return _sql_union(parts)


def _foreign_key_sql() -> str:
    parts = []
    for child, col, parent in schema.REFERENCES:
        parts.append(
            f"SELECT DISTINCT '{child}' AS table_name, 'foreign_key' AS check_name, "
            f"'{col}' AS column_name, c.id AS row_id, CAST(c.{col} AS VARCHAR) AS detail "
            f"FROM {child} c WHERE c.{col} IS NOT NULL "
            f"AND c.{col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
        )
    return _sql_union(parts)


def _type_bounds_sql() -> str:
    parts = []
    for table in schema.TABLES:
        for col, limit in schema.bounded_text_columns(table):
            parts.append(
                f"SELECT DISTINCT '{table}' AS table_name, 'type_bounds' AS check_name, "
                f"'{col}' AS column_name, id AS row_id, "
                f"'length=' || length({col}) || ' limit={limit}' AS detail "
                f"FROM {table} WHERE length({col}) > {limit}"
            )
        for col, dtype in schema.decimal_columns(table):
            parts.append(
                f"SELECT DISTINCT '{table}', 'type_bounds', '{col}', id, "
                f"'value=' || CAST({col} AS VARCHAR) "
                f"FROM {table} WHERE {col} IS NOT NULL "
                f"AND TRY_CAST({col} AS DECIMAL({dtype.precision},{dtype.scale})) IS NULL"
            )
    return _sql_union(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()
CHECK_TYPE_BOUNDS_SQL = _type_bounds_sql()
VALIDATE_DATASET_SQL = _sql_union(
    [f"({q})" for q in (CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_FOREIGN_KEY_SQL, CHECK_TYPE_BOUNDS_SQL)]
)
