"""An exactly-once keyed sink for streaming aggregates written with ``foreachBatch``.

Each micro-batch writes its updated rows into a new attempt folder, then a commit record
naming that attempt and the batch id.  A batch that is replayed after a restart and already
has a commit record is skipped; an attempt without a commit record is never read.  Readers
keep, per key, the row of the highest committed batch, which is the key's current value in
update output mode.  Nothing is ever deleted.

After every so many batches the current rows are written out whole.  Readers start from the newest
of these snapshots and add only the batches since, so reading does not slow down with a stream's age.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.runs import finished

COMMITS = "_commits"
SNAPSHOTS = "_snapshots"


class KeyedBatchSink:
    """Upsert sink under ``folder`` keyed by ``keys``; optionally ``transform`` each batch
    (a batch-mode DataFrame function, for example a join to a static table) before it is
    written."""

    def __init__(self, folder: str, keys: list[str], transform=None, snapshot_every: int = 100):
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.transform = transform
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if finished(spark, f"{self.folder}/{COMMITS}/{batch_id:012d}-*"):
            return
        rows = self.transform(batch) if self.transform else batch
        self._commit(COMMITS, batch_id, rows.withColumn("_batch", F.lit(int(batch_id)).cast("long")))
        if (batch_id + 1) % self.snapshot_every == 0:
            self._commit(SNAPSHOTS, batch_id, self._current(spark))

    def _commit(self, kind: str, batch_id: int, rows: DataFrame) -> None:
        """Write rows into a folder of their own, then the record that names it."""
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{'batch' if kind == COMMITS else 'snapshot'}-{name}"
        rows.write.parquet(path)
        rows.sparkSession.createDataFrame([(int(batch_id), path)], "batch_id bigint, path string").coalesce(
            1
        ).write.json(f"{self.folder}/{kind}/{name}")

    def _current(self, spark: SparkSession) -> DataFrame | None:
        """Per key, the row of the highest committed batch, with its batch; None before the first."""
        def batch_of(record: str) -> str:
            return record.rstrip("/").rsplit("/", 1)[1][:12]

        records = finished(spark, f"{self.folder}/{SNAPSHOTS}/*")[-1:]
        records += [c for c in finished(spark, f"{self.folder}/{COMMITS}/*") if not records or batch_of(c) > batch_of(records[0])]
        if not records:
            return None
        paths = [r["path"] for r in spark.read.json(records).select("path").collect()]
        latest = Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        return spark.read.parquet(*paths).withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Current rows: per key, the row of the highest committed batch."""
        rows = self._current(spark)
        if rows is not None:
            return rows.drop("_batch")
        if schema is None:
            raise FileNotFoundError(f"nothing committed under {self.folder}")
        return spark.createDataFrame([], schema)
