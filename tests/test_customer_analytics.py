"""Shopper analytics against their reference SQL."""

from __future__ import annotations

import pytest

from shopflow.operators import customer_analytics as ca
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    (ca.customer_rfm, ca.CUSTOMER_RFM_SQL),
    (ca.signup_cohort_retention, ca.SIGNUP_COHORT_RETENTION_SQL),
    (ca.customer_order_gaps, ca.CUSTOMER_ORDER_GAPS_SQL),
    (ca.duplicate_customer_accounts, ca.DUPLICATE_CUSTOMER_ACCOUNTS_SQL),
    (ca.duplicate_city_names, ca.DUPLICATE_CITY_NAMES_SQL),
    (ca.duplicate_item_listings, ca.DUPLICATE_ITEM_LISTINGS_SQL),
    (ca.repair_rotated_employees, ca.REPAIR_ROTATED_EMPLOYEES_SQL),
    (ca.resolve_city_by_name, ca.RESOLVE_CITY_BY_NAME_SQL),
    (ca.reorder_interval_by_item, ca.REORDER_INTERVAL_BY_ITEM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(ShopTables(spark, folder)), sql, folder)


def test_repair_puts_values_back(spark):
    # Rows made up for the test: one rotated, one already in order, one with a code-like name.
    rows = [
        (1, "Ana", "Pérez", "EMP_C1"),
        (2, "EMP_C2", "Luis", "Gómez"),
        (3, "EMP_C3", "EMP_C9", "EMP_C4"),
        (4, "Eva", "Ruiz", "EMP_C4\n"),
    ]
    df = spark.createDataFrame(rows, "id long, employee_code string, first_name string, last_name string")
    t = ShopTables.from_frames(spark, {"employee": df})
    got = {r["id"]: tuple(r)[1:] for r in ca.repair_rotated_employees(t).collect()}
    assert got[1] == ("EMP_C1", "Ana", "Pérez", True)
    assert got[2] == ("EMP_C2", "Luis", "Gómez", False)
    assert got[3] == ("EMP_C3", "EMP_C9", "EMP_C4", False)
    assert got[4] == ("Eva", "Ruiz", "EMP_C4\n", False)
