"""Delivery analytics against their reference SQL."""

from __future__ import annotations

import pytest

from shopflow.operators import delivery_analytics as da
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    (da.late_delivery_rate_by_city, da.LATE_DELIVERY_RATE_BY_CITY_SQL),
    (da.stuck_in_transit, da.STUCK_IN_TRANSIT_SQL),
    (da.redelivery_report, da.REDELIVERY_REPORT_SQL),
    (da.employee_delivery_performance, da.EMPLOYEE_DELIVERY_PERFORMANCE_SQL),
    (da.box_load_by_employee, da.BOX_LOAD_BY_EMPLOYEE_SQL),
    (da.shipment_reconciliation, da.SHIPMENT_RECONCILIATION_SQL),
    (da.replacement_rate_by_item, da.REPLACEMENT_RATE_BY_ITEM_SQL),
    (da.delivery_slot_load, da.DELIVERY_SLOT_LOAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(ShopTables(spark, folder)), sql, folder)
