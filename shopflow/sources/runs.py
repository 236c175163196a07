"""Versioned output folders with completion markers.

A job that writes several tables writes them into a new run folder under its output folder
(``<out>/run-<time>-<id>/``) and writes the marker ``_COMPLETE`` last.  Readers take the newest
run that has a marker, so output of a run that stopped part-way is never read, and a rerun never
doubles rows or needs to delete earlier output.

A table may consist of parts written by several runs.  The marker of a run then lists the folders of
every table's parts, those of earlier runs included, so a run writes only what is new.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"
_MARKER_SCHEMA = "run string, tables string, parts map<string, array<string>>"


def new_run_folder(out_folder: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{out_folder.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def mark_complete(
    spark: SparkSession, run_folder: str, tables: list[str], parts: dict[str, list[str]] | None = None
) -> None:
    """Write the completion marker: one JSON row naming the run, its tables and, for tables made of
    parts, the folders of these."""
    spark.createDataFrame([(run_folder, ",".join(tables), parts or {})], _MARKER_SCHEMA).coalesce(
        1
    ).write.json(f"{run_folder}/{MARKER}")


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has ended (they hold ``_SUCCESS``).  An empty list
    means there are none; a store that cannot be read raises an error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(found.getPath().getParent()) for found in store.globStatus(path) or [])


def latest_complete_run(spark: SparkSession, out_folder: str) -> str | None:
    """The newest run folder under ``out_folder`` with a completion marker, if any."""
    written = finished(spark, f"{out_folder.rstrip('/')}/run-*/{MARKER}")
    if not written:
        return None
    markers = spark.read.json(written)
    runs = [r["run"] for r in markers.select("run").collect()]
    return max(runs) if runs else None


def table_parts(spark: SparkSession, out_folder: str) -> dict[str, list[str]]:
    """The folders that hold each table of the newest complete run; fails if there is none."""
    run = latest_complete_run(spark, out_folder)
    if run is None:
        raise FileNotFoundError(f"no complete run under {out_folder}")
    marker = spark.read.schema(_MARKER_SCHEMA).json(f"{run}/{MARKER}").first()
    whole = {table: [f"{run}/{table}.parquet"] for table in marker["tables"].split(",") if table}
    return whole | (marker["parts"] or {})


def read_run_table(spark: SparkSession, out_folder: str, table: str) -> DataFrame:
    """Read ``table`` from the newest complete run; fails if there is none."""
    return spark.read.parquet(*table_parts(spark, out_folder)[table])
