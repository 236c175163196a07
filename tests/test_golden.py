"""A small shop worked out by hand: three cities, three shoppers, four items, five orders.

Orders are placed at 2024-01-01 00:00; times below are hours after that.  Orders 1 to 4 go
in transit at hour 3 and have one delivery each; order 5 is placed twice and never confirmed.
Every row, including the shoppers' names, e-mails and passwords, is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.operators import builders, reports
from shopflow.sources.tables import ShopTables

T0 = dt.datetime(2024, 1, 1)
HOUR = 3_600_000_000


def h(x):
    return None if x is None else T0 + dt.timedelta(hours=x)


ORDERS = [  # id, customer, city, confirmed hour, delivered hour
    (1, 1, 1, 1, 25),
    (2, 1, 1, 1, 49),
    (3, 2, 2, 2, 42),
    (4, 3, 3, 1, None),
]
LINES = [  # order, item, quantity, line price
    (1, 1, 1, "10.00"), (1, 2, 2, "40.00"),
    (2, 1, 3, "30.00"), (2, 1, 1, "10.00"),
    (3, 3, 1, "35.00"),
    (4, 4, 1, "5.00"),
    (5, 2, 5, "100.00"),
]


def shop(spark, extra_confirm=None, price_4=None, no_actual=False):
    city = spark.createDataFrame(
        [(i, f"Ciudad {i}", f"0000{i}") for i in (1, 2, 3)], "id long, city_name string, postal_code string"
    )
    shopper = spark.createDataFrame(
        [
            (i, f"N{i}", f"A{i}", f"u{i}", "abcd1234", T0, "ab12", None, f"u{i}@x", None, c, None, c, "Calle 1")
            for i, c in ((1, 1), (2, 2), (3, 3))
        ],
        "id long, first_name string, last_name string, user_name string, password string, "
        "time_inserted timestamp_ntz, confirmation_code string, time_confirmed timestamp_ntz, "
        "contact_email string, contact_phone string, city_id long, address string, "
        "delivery_city_id long, delivery_address string",
    )
    placed = [(o, c, T0, None, city_, "Calle 1", None, None) for o, c, city_, _, _ in ORDERS]
    placed.append((5, 2, T0, None, 2, "Calle 1", None, None))
    placed_order = spark.createDataFrame(
        placed,
        "id long, customer_id long, time_placed timestamp_ntz, details string, delivery_city_id long, "
        "delivery_address string, grade_customer int, grade_employee int",
    )
    events, eid = [], 0

    def ev(order, status, hour):
        nonlocal eid
        eid += 1
        events.append((eid, order, status, h(hour), None))

    for o, _, _, conf, deliv in ORDERS:
        ev(o, 1, 0)
        ev(o, 2, conf)
        ev(o, 3, 3)
        if deliv is not None:
            ev(o, 4, deliv)
    ev(5, 1, 0)
    ev(5, 1, 1)
    if extra_confirm:
        ev(extra_confirm, 2, 2)
    order_status = spark.createDataFrame(
        events, "id long, placed_order_id long, status_catalog_id long, status_time timestamp_ntz, details string"
    )
    delivery = spark.createDataFrame(
        [(o, h(15), None if no_actual else h(d), None, o, 1) for o, _, _, _, d in ORDERS],
        "id long, delivery_time_planned timestamp_ntz, delivery_time_actual timestamp_ntz, notes string, "
        "placed_order_id long, employee_id long",
    )
    lines = [
        (i + 1, o, it, Decimal(q), Decimal(price_4 if (o == 4 and price_4) else p))
        for i, (o, it, q, p) in enumerate(LINES)
    ]
    order_item = spark.createDataFrame(
        lines, "id long, placed_order_id long, item_id long, quantity decimal(10,3), price decimal(10,2)"
    )
    item = spark.createDataFrame(
        [(i, f"Item {i}", Decimal("10.00"), None, None, 1) for i in (1, 2, 3, 4)],
        "id long, item_name string, price decimal(10,2), item_photo string, description string, unit_id long",
    )
    catalog = spark.createDataFrame(
        [(1, "order placed"), (2, "order confirmed"), (3, "in transit"), (4, "delivered")],
        "id long, status_name string",
    )
    employee = spark.createDataFrame([(1, "EMP_C1", "Ana", "Paz")], "id long, employee_code string, first_name string, last_name string")
    return ShopTables.from_frames(
        spark,
        {
            "city": city, "shopper": shopper, "placed_order": placed_order, "order_status": order_status,
            "delivery": delivery, "order_item": order_item, "item": item, "status_catalog": catalog,
            "employee": employee,
        },
    )


def customers(df):
    return sorted(r["id"] for r in df.collect())


def test_top_order_customers_rounding_and_repeats(spark):
    t = shop(spark)
    assert customers(reports.top_order_customers(t)) == []
    assert customers(reports.top_order_customers(t, fraction="0.5")) == [1, 1, 2, 3]
    assert customers(reports.top_order_customers(t, fraction="0.5", basis="orders")) == [1, 1, 2]
    assert customers(reports.top_order_customers(t, fraction="0.5", distinct=True)) == [1, 2, 3]


@pytest.mark.parametrize("local_limit", [100_000, 1])
def test_top_order_customers_either_ranking_path(spark, local_limit):
    t = shop(spark)
    got = reports.top_order_customers(t, fraction="0.5", local_limit=local_limit)
    assert customers(got) == [1, 1, 2, 3]


def test_slowest_cities_null_first(spark):
    rows = reports.slowest_cities(shop(spark)).orderBy("rank").collect()
    assert [(r["id"], r["dispatch_time"], r["rank"]) for r in rows] == [
        (3, None, 1), (2, 40 * HOUR, 2), (1, 36 * HOUR, 3)
    ]
    last = reports.slowest_cities(shop(spark), nulls_first=False).orderBy("rank").collect()
    assert [r["id"] for r in last] == [2, 1, 3]


def test_top_spending_customers_and_variants(spark):
    assert customers(reports.top_spending_customers(shop(spark), k=2)) == [1, 2]
    # A second confirmation of order 3 doubles its value: 70.00 for shopper 2.
    t = shop(spark, extra_confirm=3)
    totals = reports.confirmed_order_values(t).groupBy("customer_id").agg(F.sum("value").alias("v"))
    assert {r["customer_id"]: r["v"] for r in totals.collect()}[2] == Decimal("70.00")
    # A tie at 35.00 between shoppers 2 and 3 goes to the smaller id.
    assert customers(reports.top_spending_customers(shop(spark, price_4="35.00"), k=2)) == [1, 2]


def test_slowest_items_ties_and_all_null(spark):
    rows = reports.slowest_items(shop(spark)).collect()
    assert sorted((r["id"], r["dispatch_time"]) for r in rows) == [(1, 40 * HOUR), (3, 40 * HOUR)]
    assert reports.slowest_items(shop(spark, no_actual=True)).count() == 0


def test_boxes_for_shipped_lines(spark):
    t = shop(spark)
    packed = builders.pack_boxes(t["order_status"], t["delivery"], t["order_item"], t["employee"])
    assert sorted(r["box_code"] for r in packed.collect()) == [f"BX{i}" for i in range(6)]
