"""Physical plans of the main jobs: no Cartesian products or nested-loop joins, no Python
evaluation, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopflow.operators import delivery_analytics as da
from shopflow.operators import order_analytics as oa
from shopflow.operators import reports
from shopflow.operators import status_history as sh
from shopflow.sources.tables import ShopTables

JOBS = [
    reports.slowest_cities,
    reports.top_spending_customers,
    reports.slowest_items,
    reports.dispatch_time_by_city,
    oa.order_confirmed_totals,
    oa.daily_order_revenue,
    oa.top_items_per_city,
    sh.current_order_status,
    sh.status_timeline_anomalies,
    da.late_delivery_rate_by_city,
    da.shipment_reconciliation,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("fn", JOBS, ids=lambda f: f.__name__)
def test_plan_has_no_cartesian_or_python(spark, sf001, fn):
    plan = _plan(fn(ShopTables(spark, sf001)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_confirmed_filter_and_pruning_reach_the_scans(spark, sf001):
    plan = _plan(reports.slowest_cities(ShopTables(spark, sf001)))
    assert "PushedFilters: [IsNotNull(status_name), EqualTo(status_name,order confirmed)" in plan
    # The status history is read without its free-text details column.
    assert "ReadSchema: struct<id:bigint,placed_order_id:bigint,status_catalog_id:bigint,status_time:timestamp_ntz>" in plan
