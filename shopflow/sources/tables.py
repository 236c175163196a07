"""Reading the shop's business tables.

Tables are Parquet files named after the table (``<folder>/<table>.parquet``).  Reads are lazy,
so Catalyst prunes columns and pushes filters into each scan.  Two tables, ``order_item`` and
``order_status``, may hold the same row more than once (same id, same values); jobs count such
copies once with :func:`distinct_copies` (or :func:`one_per_id`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import schema


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Lazily scan one table; the stored schema is used as it is."""
    return spark.read.parquet(table_path(folder, table))


class ShopTables:
    """Lazy access to the business tables of one folder, by name: ``tables["placed_order"]``.

    Tables that may carry repeated rows come back with one row per id already
    (``distinct=True``, the default; the status history without its free-text ``details``);
    ``raw(name)`` gives the stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.frames = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> ShopTables:
        """Tables given as DataFrames (for example built in memory) instead of a folder."""
        return cls(spark, None, frames)

    def raw(self, table: str) -> DataFrame:
        if table in self.frames:
            return self.frames[table]
        if self.folder is None:
            raise KeyError(f"no table {table!r}")
        return read_table(self.spark, self.folder, table)

    def get(self, table: str, distinct: bool = True) -> DataFrame:
        df = self.raw(table)
        if distinct and table in schema.TABLES_WITH_COPIES:
            df = distinct_copies(df, DEDUPE_COLUMNS.get(table))
        return df

    def __getitem__(self, table: str) -> DataFrame:
        return self.get(table)

    def distinct(self, table: str, *columns: str) -> DataFrame:
        """``id`` and ``columns`` of ``table`` without copies: only these columns are read and
        compared, so a job that needs a few columns of a wide table shuffles only those."""
        df = self.raw(table).select("id", *columns)
        if table in schema.TABLES_WITH_COPIES:
            df = df.distinct()
        return df


# Columns that identify a row of a table with copies; the long free-text ``details`` of a
# status event is left out, so it is never shuffled to remove copies.
DEDUPE_COLUMNS = {
    "order_status": ["id", "placed_order_id", "status_catalog_id", "status_time"],
}


def distinct_copies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove identical copies of rows (rows equal in id are equal in every column).

    Deduplicating on all kept columns, rather than on the id alone, lets Catalyst push later
    filters below the deduplication, so only the rows a job needs are shuffled, and map-side
    partial aggregation collapses copies before the shuffle."""
    if columns:
        df = df.select(*columns)
    return df.distinct()


def one_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per id of a table whose repeated ids are identical copies.

    Planned as a hash aggregate on the id with a map-side partial step, so copies collapse
    before the shuffle and even an id with very many copies costs one row per task.
    """
    return df.dropDuplicates([key])


def table_job(fn):
    """Wrap ``fn(tables)`` as ``job(spark, folder)``, reading the tables from ``folder``."""

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(ShopTables(spark, folder))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"Run :func:`{fn.__name__}` over the tables in ``folder``."
    return job
