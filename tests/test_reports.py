"""The reports' ranking plans and rounding; tests/test_golden.py holds their hand-worked answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow.operators import reports
from shopflow.sources.tables import ShopTables


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_top_order_customers_distributed_ranking_matches(spark, request, which):
    """A large k is ranked by range partitioning and per-partition offsets instead of a
    take-ordered plan; both give the same rows."""
    t = ShopTables(spark, request.getfixturevalue(which))
    ranked = reports.top_order_customers(t, local_limit=10).collect()
    assert ranked and sorted(map(str, ranked)) == sorted(map(str, reports.top_order_customers(t).collect()))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_slowest_cities_head_the_full_ranking(spark, request, which):
    t = ShopTables(spark, request.getfixturevalue(which))
    ranking = reports.dispatch_time_by_city(t).orderBy(F.desc_nulls_first("mean_us"), "delivery_city_id")
    assert {r[0] for r in reports.slowest_cities(t).collect()} == {r[0] for r in ranking.limit(5).collect()}


def test_fraction_rounds_half_away_from_zero():
    assert reports.fraction_of(9, "0.05") == 0
    assert reports.fraction_of(10, "0.05") == 1
    assert reports.fraction_of(50, "0.05") == 3
    assert reports.fraction_of(7, "0.5") == 4
