"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shopflow.session import checkpoint_dir


def written(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet into a new folder under the checkpoint folder, and return its path."""
    folder = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The rows are computed once, later steps start from the files, and a lost executor costs no
    recomputation."""
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))
