"""Profiles of tables: NULLs, different values, least and greatest value of every column.

A table is read once for all its columns.  Different values are counted with sketches that can be
merged, so the profile of a table with new rows comes from the stored profile and the new rows alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.sources.tables import ShopTables, table_job

#: Sketches have 2^14 registers: a standard error of 0.8%, and exact counts up to about 2,000.
REGISTERS_LOG2 = 14


def column_sketches(df: DataFrame) -> DataFrame:
    """One row per column: column_name, row_count, nulls, a sketch of the different values, and the
    least and greatest value as text.  Texts compare by code point, numbers and times by value."""

    def facts(name: str):
        c = F.col(f"`{name}`")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(c.isNull()).alias("nulls"),
            F.hll_sketch_agg(c.cast("string"), REGISTERS_LOG2).alias("sketch"),
            F.min(c).cast("string").alias("least"),
            F.max(c).cast("string").alias("greatest"),
        )

    return df.agg(F.array(*[facts(name) for name in df.columns]).alias("columns")).select(F.inline("columns"))


def merged_counts(sketches: DataFrame, *keys: str) -> DataFrame:
    """Row counts, NULLs and distinct_values of ``sketches`` added up by ``keys``, for example of the
    parts of a table."""
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
    )


def profile_tables(t: ShopTables) -> DataFrame:
    """The profile of every column of the business tables, repeated rows included."""
    frames = [
        column_sketches(t.raw(table)).select(
            F.lit(table).alias("table_name"), "column_name", "row_count", "nulls",
            F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("distinct_values"), "least", "greatest",
        )
        for table in schema.TABLES
    ]
    return reduce(DataFrame.unionByName, frames)


profile_tables_job = table_job(profile_tables)
