"""Seed vocabulary files: header CSV files loaded into declared columns.

Columns are bound by position under a declared schema (the header's names are ignored and
nothing is inferred), a malformed line fails the load, a quoted empty field stays an empty
string while an empty unquoted field is NULL, and every row keeps its line number in the file.
Blank lines count: in a file of one text column each is an empty string, elsewhere malformed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopflow.operators.ranking import positions

# Declared columns and field separator of each seed file kind.
SEED_FILES: dict[str, tuple[str, str]] = {
    "census": ("city string, population int, zips string", ","),
    "first_names": ("name string", ","),
    "surnames": ("name string, count int", ","),
    "streets": ("name string", ","),
    "products": ("name string, unit string, metric int", ","),
    "brands": ("name string", "~"),
    "phones": ("number string", ","),
}

# Stands for NULL in no real file, so that a quoted empty field reads as an empty string.
_NO_NULL_TOKEN = "\u0000NULL\u0000"


def read_seed_csv(spark: SparkSession, path: str, columns: str, sep: str = ",") -> DataFrame:
    """Rows of one header CSV file (or a folder or glob of them, read in path order, each with
    its own header) under ``columns``, with ``line``: the position of the data line, from 1.

    Lines are read as text and parsed one by one, because the CSV reader skips blank lines."""
    schema = StructType.fromDDL(columns)
    stored = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    placed = positions(stored, [F.asc("_file"), F.asc("_block"), F.asc("_row")], name="_place")
    # One row per file: where its header stands, and how many headers have come by then.
    headers = placed.groupBy("_file").agg(F.min("_place").alias("_header")).withColumn(
        "_headers", F.row_number().over(Window.orderBy("_header"))
    )
    data = placed.join(headers, "_file").where(F.col("_place") > F.col("_header"))
    options = {
        "mode": "FAILFAST", "sep": sep, "quote": '"', "escape": '"', "nullValue": _NO_NULL_TOKEN,
    }
    parsed = F.from_csv("value", columns, options)
    if [f.dataType for f in schema] == [StringType()]:
        blank = F.struct(F.lit("").alias(schema[0].name))
        parsed = F.when(F.col("value") == "", blank).otherwise(parsed)
    return data.select(parsed.alias("_fields"), (F.col("_place") - F.col("_headers")).alias("line")).select(
        "_fields.*", "line"
    )


def load_seed_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    columns, sep = SEED_FILES[kind]
    return read_seed_csv(spark, path, columns, sep)


def load_vocabulary_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Load products, brands and phones files into one frame: file, line, name, unit and
    metric, all as text (NULL where a file lacks the column)."""
    frames = []
    for kind, path in paths.items():
        df = load_seed_file(spark, path, kind)
        name = F.col("number") if kind == "phones" else F.col("name")
        frames.append(
            df.select(
                F.lit(kind).alias("file"),
                F.col("line"),
                name.alias("name"),
                (F.col("unit") if "unit" in df.columns else F.lit(None).cast("string")).alias("unit"),
                (F.col("metric") if "metric" in df.columns else F.lit(None)).cast("string").alias(
                    "metric"
                ),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)
