"""Jobs that must leave tables behind: each is run and its tables are read back."""

import glob
import os

import pytest

from shopflow.operators import builders, keys, status_history
from shopflow.session import checkpoint_dir
from shopflow.sources import loader, provision, runs


@pytest.mark.parametrize(
    "job,tables",
    [
        (provision.provision_business_schema_job, {"shop-schema/*/status_catalog": 4, "shop-schema/*/shopper": 0}),
        (status_history.dedupe_status_events_job, {"status/*/order_status": None}),
        (builders.build_items_job, {"built-items/*/unit": None}),
        (builders.pack_boxes_job, {"packed-boxes/*/box": None, "packed-boxes/*/item_in_box": None}),
        (keys.get_or_create_units_job, {"units/*/unit": None}),
        (loader.load_business_tables_job, {"shop-load/*/placed_order": None}),
    ],
    ids=lambda x: getattr(x, "__name__", "tables"),
)
def test_job_writes_its_tables(spark, odd_dir, job, tables):
    assert job(spark, odd_dir).count() > 0
    root = checkpoint_dir(spark).removeprefix("file:")
    for pattern, rows in tables.items():
        found = glob.glob(f"{root}/{pattern}.parquet")
        assert found
        n = spark.read.parquet(max(found, key=os.path.getmtime)).count()
        assert n == rows if rows is not None else n > 0


def test_interrupted_commits_are_not_read_and_not_trusted(spark, scratch_dir):
    from shopflow.streaming.sinks import COMMITS, KeyedBatchSink

    sink = KeyedBatchSink(scratch_dir, ["k"])
    os.makedirs(f"{scratch_dir}/{COMMITS}/{0:012d}-stopped/_temporary")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    for _ in range(2):  # the replay of a committed batch changes nothing
        sink(batch, 0)
        assert sorted(map(tuple, sink.read(spark).collect())) == [(1, "a"), (2, "b")]


def test_a_store_that_cannot_be_read_is_an_error(spark):
    assert runs.latest_complete_run(spark, "file:/no/such/folder") is None
    with pytest.raises(Exception, match="nosuchstore"):
        runs.latest_complete_run(spark, "nosuchstore://host/folder")
