"""Generators: exact laws on every row, and distribution laws against their stated chances."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.operators import builders as b
from shopflow.operators import keys
from shopflow.operators import sampling as sm
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

AS_OF = dt.datetime(2026, 12, 1)


def test_customers_follow_their_rules(spark, sf0001):
    t = ShopTables(spark, sf0001)
    df = b.build_customers(t, 300, seed=3).toPandas()
    assert sorted(df["id"]) == list(range(1, 301))
    assert (df["user_name"] == df["first_name"] + df["last_name"] + df["id"].astype(str)).all()
    assert (df["contact_email"] == df["first_name"] + df["last_name"] + (df["id"] * 10).astype(str) + "@gmail.com").all()
    assert df["password"].str.fullmatch("[0-9a-f]{8}").all()
    assert df["confirmation_code"].str.fullmatch("[0-9a-f]{4}").all()
    assert (df["time_inserted"] <= AS_OF).all() and (df["time_inserted"] > dt.datetime(2026, 2, 1)).all()
    gap = df["time_confirmed"] - df["time_inserted"]
    assert (gap >= dt.timedelta(0)).all() and (gap < dt.timedelta(hours=1)).all()
    assert (df["city_id"] == df["delivery_city_id"]).all() and (df["address"] == df["delivery_address"]).all()
    house = df["address"].str.split(" ").str[0].astype(int)
    assert house.between(100, 200).all()
    assert df["placed_orders_rate"].between(100, 900).all()


def test_items_and_units(spark, sf0001):
    t = ShopTables(spark, sf0001)
    items, units = b.build_items(t, 200, seed=5)
    it, un = items.toPandas(), units.toPandas()
    assert sorted(it["id"]) == list(range(1, 201))
    assert it["price"].map(float).between(0.10, 100.00).all()
    assert sorted(un["id"]) == list(range(1, len(un) + 1))
    first_use = it.groupby("unit_id")["id"].min().sort_index()
    assert list(first_use.values) == sorted(first_use.values)
    assert it["item_photo"].isna().all() and it["description"].isna().all()


def test_employees_keep_or_fix_rotation(spark, sf0001):
    t = ShopTables(spark, sf0001)
    rotated = b.build_employees(t, 10).orderBy("id").collect()
    assert [r["last_name"] for r in rotated] == [f"EMP_C{i}" for i in range(1, 11)]
    fixed = b.build_employees(t, 10, fix_defects=True).orderBy("id").collect()
    assert [r["employee_code"] for r in fixed] == [f"EMP_C{i}" for i in range(1, 11)]


def test_status_history_branches_by_age(spark):
    # Ages of 59 minutes, exactly 1 hour, exactly 5 hours, exactly 5 days and 30 days.
    ages = [dt.timedelta(minutes=59), dt.timedelta(hours=1), dt.timedelta(hours=5), dt.timedelta(days=5), dt.timedelta(days=30)]
    orders = spark.createDataFrame([(i + 1, AS_OF - a) for i, a in enumerate(ages)], "id long, time_placed timestamp_ntz")
    ev = b.expand_status_history(orders, seed=1).toPandas()
    by = ev.groupby("placed_order_id")["status_catalog_id"].apply(list).to_dict()
    assert by[1] == [1]
    assert by[2] == [1, 1]
    assert by[3] in ([1, 2, 3], [1, 2, 3, 4])
    assert by[4] == [1, 2, 3, 4]
    assert by[5] == [1, 2, 3, 4]
    for _, g in ev.groupby("placed_order_id"):
        assert list(g.sort_values("seq")["status_time"]) == sorted(g["status_time"])


def test_units_average_exactly(spark):
    for n in (0, 1, 2, 7):
        for m in (1, 5):
            orders = spark.range(10, 10 + n)
            u = b.allocate_order_units(orders, m, seed=2).toPandas()
            assert len(u) == n
            assert u["units"].sum() == n * m
            assert u["units"].between(1, 2 * m - 1).all() or n == 0


def test_parts_sum_to_totals(spark):
    df = spark.createDataFrame([(1, 1), (2, 7), (3, 40), (4, 0)], "placed_order_id long, total int")
    parts = b.split_parts(df, "placed_order_id", "total", 9, "p").toPandas()
    sums = parts.groupby("placed_order_id")["units"].sum().to_dict()
    assert sums == {1: 1, 2: 7, 3: 40}
    assert (parts["units"] >= 1).all()


def test_order_lines_price_is_quantity_times_price(spark, sf0001):
    t = ShopTables(spark, sf0001)
    lines = b.expand_order_lines(t["placed_order"], t["item"], 5, seed=4)
    prices = t["item"].select(F.col("id").alias("item_id"), F.col("price").alias("unit"))
    bad = lines.join(prices, "item_id").where(F.col("price") != F.col("quantity") * F.col("unit"))
    assert bad.count() == 0
    per_order = lines.groupBy("placed_order_id").agg(F.sum("quantity").alias("q")).toPandas()
    assert float(per_order["q"].sum()) == 5 * t["placed_order"].count()


def test_boxes_one_per_delivery_and_line(spark, sf0001):
    t = ShopTables(spark, sf0001)
    packed = b.pack_boxes(t["order_status"], t["delivery"], t["order_item"], t["employee"])
    rows = packed.toPandas()
    codes = sorted(int(c[2:]) for c in rows["box_code"])
    assert codes == list(range(len(rows)))
    assert not rows.duplicated(["delivery_id", "order_item_id"]).any()


def test_uniform_pick_frequencies(spark):
    rows = spark.range(100_000)
    cands = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "c")], "k long, v string")
    got = sm.pick_uniform(rows, ["id"], cands, [F.asc("k")], 11, "u").groupBy("v").count().toPandas()
    freq = dict(zip(got["v"], got["count"] / 100_000))
    for v, p in {"a": 0.5, "b": 0.25, "c": 0.25}.items():
        assert abs(freq[v] - p) < 4 * sm.expected_standard_error(p, 100_000)


def test_uniform_pick_empty_candidates_gives_null(spark):
    rows = spark.range(5)
    cands = spark.createDataFrame([], "k long")
    assert sm.pick_uniform(rows, ["id"], cands, [F.asc("k")], 1, "u").where("k is null").count() == 5


def test_weighted_chances_match_simulation(spark):
    rng = np.random.default_rng(0)
    rates = np.array([100.0, 130.0, 250.0, 500.0, 880.0])
    df = spark.createDataFrame([(i, float(r)) for i, r in enumerate(rates)], "id long, rate double")
    ch = dict(sm.inverse_rate_chances(df, "id", "rate").toPandas().values.tolist())
    sim = np.bincount((rng.random((200_000, 5)) * rates).argmin(1), minlength=5) / 200_000
    for i in range(5):
        assert abs(ch[i] - sim[i]) < 4 * sm.expected_standard_error(sim[i], 200_000) + 1e-3
    weights = [8.0, 4.0, 3.0, 1.0]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "id long, w double")
    ch = dict(sm.scaled_max_chances(df, "id", "w").toPandas().values.tolist())
    assert [round(ch[i], 3) for i in range(4)] == [0.702, 0.202, 0.093, 0.003]


def test_surrogate_keys_are_dense_and_partition_free(spark, sf0001):
    t = ShopTables(spark, sf0001)
    a = keys.status_surrogate_keys(t).toPandas().sort_values("id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = keys.status_surrogate_keys(t).toPandas().sort_values("id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a["new_id"]) == list(range(1, len(a) + 1))
    assert list(a["new_id"]) == list(again["new_id"])


def test_get_or_create_units_numbers_new_names(spark):
    units = spark.createDataFrame([(1, "kg", "kg"), (3, "lt", "lt")], "id long, unit_name string, unit_short string")
    items = spark.createDataFrame(
        [(1, 3), (2, 99), (3, None), (4, 7), (5, 99), (6, 1)],
        "id long, unit_id long",
    )
    t = ShopTables.from_frames(spark, {"unit": units, "item": items})
    mapping, new = keys.get_or_create_units(t)
    got = {r["item_id"]: (r["unit_name"], r["unit_id"]) for r in mapping.collect()}
    assert got == {1: ("lt", 3), 2: ("u99", 4), 4: ("u7", 5), 5: ("u99", 4), 6: ("kg", 1)}
    assert sorted((r["id"], r["unit_name"]) for r in new.collect()) == [(4, "u99"), (5, "u7")]


def test_boxes_written_as_two_tables(spark, sf0001, scratch_dir):
    t = ShopTables(spark, sf0001)
    packed = b.pack_boxes(t["order_status"], t["delivery"], t["order_item"], t["employee"])
    b.write_boxes(packed, scratch_dir)
    box = spark.read.parquet(f"{scratch_dir}/box.parquet")
    contents = spark.read.parquet(f"{scratch_dir}/item_in_box.parquet")
    assert box.count() == contents.count() == packed.count()
    assert contents.join(box.select(F.col("id").alias("box_id")), "box_id", "left_anti").count() == 0


def test_price_bias_chances_match_simulation_on_a_catalogue(spark):
    # A made-up catalogue of 300 items with cent prices from 0.10 to 100.00, some repeated.
    rng = np.random.default_rng(5)
    prices = np.round(rng.uniform(0.10, 100.00, 300), 2)
    prices[:20] = prices[20:40]
    df = spark.createDataFrame([(i, float(p)) for i, p in enumerate(prices)], "id long, price double")
    ch = dict(sm.price_bias_chances(df, "id", "price").toPandas().values.tolist())
    n = 200_000
    winners = np.empty(n, dtype=int)
    for s in range(0, n, 20_000):
        winners[s : s + 20_000] = (rng.random((20_000, len(prices))) + 0.003 * prices).argmin(1)
    freq = np.bincount(winners, minlength=len(prices)) / n
    # Compare by price decile: sums of chances against sums of frequencies.
    order = np.argsort(prices)
    for group in np.array_split(order, 10):
        p = sum(ch[i] for i in group)
        assert abs(freq[group].sum() - p) < 4 * sm.expected_standard_error(p, n) + 1e-3


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_keys_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    t = ShopTables(spark, folder)
    assert_matches_sql(keys.status_surrogate_keys(t), keys.STATUS_SURROGATE_KEYS_SQL, folder)
    assert_matches_sql(keys.get_or_create_units(t)[0], keys.GET_OR_CREATE_UNITS_SQL, folder)


def test_scaled_max_edge_weights(spark):
    null_wins = spark.createDataFrame([(1, 5.0), (2, None), (3, 9.0)], "id long, w double")
    assert dict(sm.scaled_max_chances(null_wins, "id", "w").toPandas().values.tolist()) == {1: 0.0, 2: 1.0, 3: 0.0}
    zeros = spark.createDataFrame([(1, 0.0), (2, 4.0)], "id long, w double")
    assert dict(sm.scaled_max_chances(zeros, "id", "w").toPandas().values.tolist()) == {1: 0.0, 2: 1.0}
    one = spark.createDataFrame([(9, 3.0)], "id long, w double")
    assert dict(sm.scaled_max_chances(one, "id", "w").toPandas().values.tolist()) == {9: 1.0}


def test_signup_times_take_off_months_then_days(spark):
    rows = b.signup_times(spark, 100_000).collect()
    assert [r.customer_no for r in rows] == list(range(1, 100_001))
    assert abs(sum(r.share for r in rows) / len(rows) - 0.5) < 4 * (1 / 12 / len(rows)) ** 0.5
    for r in rows[::97]:
        whole, rest = divmod(r.share * 10, 1)
        month = 12 - int(whole)
        start = dt.datetime(2026, month, 1)
        assert abs(start - dt.timedelta(days=30 * rest) - r.time_inserted) < dt.timedelta(seconds=0.1)
