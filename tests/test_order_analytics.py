"""Order and revenue analytics against their reference SQL."""

from __future__ import annotations

import pytest

from shopflow.operators import order_analytics as oa
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    (oa.order_confirmed_totals, oa.ORDER_CONFIRMED_TOTALS_SQL),
    (oa.customer_confirmed_spend, oa.CUSTOMER_CONFIRMED_SPEND_SQL),
    (oa.daily_order_revenue, oa.DAILY_ORDER_REVENUE_SQL),
    (oa.hour_of_week_order_profile, oa.HOUR_OF_WEEK_ORDER_PROFILE_SQL),
    (oa.basket_size_distribution, oa.BASKET_SIZE_DISTRIBUTION_SQL),
    (oa.city_revenue_share, oa.CITY_REVENUE_SHARE_SQL),
    (oa.top_items_per_unit, oa.TOP_ITEMS_PER_UNIT_SQL),
    (oa.top_items_per_city, oa.TOP_ITEMS_PER_CITY_SQL),
    (oa.line_price_audit, oa.LINE_PRICE_AUDIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(ShopTables(spark, folder)), sql, folder)
