"""Status-history analytics against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow.operators import status_history as sh
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    (sh.current_order_status, sh.CURRENT_ORDER_STATUS_SQL),
    (sh.order_funnel_counts, sh.ORDER_FUNNEL_COUNTS_SQL),
    (sh.stage_durations, sh.STAGE_DURATIONS_SQL),
    (sh.status_timeline_anomalies, sh.STATUS_TIMELINE_ANOMALIES_SQL),
    (sh.unconfirmed_order_backlog, sh.UNCONFIRMED_ORDER_BACKLOG_SQL),
    (sh.order_status_as_of, sh.ORDER_STATUS_AS_OF_SQL),
    (sh.dedupe_status_events, sh.DEDUPE_STATUS_EVENTS_SQL),
    (lambda t: sh.repair_repeated_placements(t.raw("order_status")), sh.REPEATED_PLACEMENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(ShopTables(spark, folder)), sql, folder)


def test_dedupe_writes_one_row_per_id(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/order_status"
    sh.write_deduplicated_status(sh.dedupe_status_events(ShopTables(spark, sf001)), out)
    back = spark.read.parquet(out)
    assert back.count() == back.select("id").distinct().count()


def test_a_repaired_history_stays_as_it_is(spark, sf001):
    once = {r.id: r for r in sh.repair_repeated_placements(ShopTables(spark, sf001).raw("order_status")).collect()}
    history = spark.createDataFrame(list(once.values())).withColumn("status_time", F.col("status_time").cast("timestamp_ntz"))
    twice = sh.repair_repeated_placements(history).collect()
    assert any(r.repaired for r in once.values()) and not any(r.repaired for r in twice)
    assert {r.id: r[:5] for r in twice} == {i: r[:5] for i, r in once.items()}
