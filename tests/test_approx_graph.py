"""Sketches against exact answers, and co-purchase and identity graphs against reference SQL
or a direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopflow.operators import approx, graph
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql, duck_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_customers_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = dict(approx.approx_distinct_customers_by_city(ShopTables(spark, folder)).toPandas().values.tolist())
    _, rows = duck_rows(
        "SELECT delivery_city_id, COUNT(DISTINCT customer_id) FROM placed_order "
        "WHERE delivery_city_id IS NOT NULL GROUP BY 1",
        folder,
    )
    exact = dict(rows)
    assert set(got) == set(exact)
    for city, n in exact.items():
        if n <= 100:
            assert got[city] == n
        else:
            assert abs(got[city] - n) <= 0.05 * n


def test_dispatch_quantiles_within_rank_error(spark, sf001):
    t = ShopTables(spark, sf001)
    got = approx.approx_dispatch_quantiles(t).toPandas().set_index("delivery_city_id")
    orders = t["placed_order"].select("id", "delivery_city_id").toPandas()
    pairs = approx.dispatch_pairs(t).toPandas().merge(orders, left_on="placed_order_id", right_on="id")
    for city, g in pairs.dropna(subset=["delivery_city_id"]).groupby("delivery_city_id"):
        values = np.sort(g["dispatch_us"].to_numpy())
        n = len(values)
        assert got.loc[city, "n"] == n
        for q, col in ((0.5, "p50_us"), (0.9, "p90_us"), (0.99, "p99_us")):
            v = got.loc[city, col]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    got = dict(approx.approx_heavy_hitter_items(ShopTables(spark, sf001)).toPandas().values.tolist())
    _, rows = duck_rows(
        "WITH oi AS (SELECT DISTINCT * FROM order_item) "
        "SELECT item_id, COUNT(*), (SELECT COUNT(*) FROM oi) FROM oi GROUP BY item_id",
        sf001,
    )
    for item, lines, n in rows:
        if lines > 0.01 * n:
            assert abs(got[item] - lines) <= 0.001 * n
        if lines < 0.009 * n:
            assert item not in got


def test_sample_is_stable_and_stratified(spark, sf001):
    t = ShopTables(spark, sf001)
    a = {r["id"] for r in approx.stratified_order_sample(t, 0.1).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["id"] for r in approx.stratified_order_sample(t, 0.1).select("id").repartition(5).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    orders = t["placed_order"].select("id", "delivery_city_id").toPandas()
    for city, g in orders.groupby(orders["delivery_city_id"].fillna(-1)):
        n = len(g)
        kept = g["id"].isin(a).sum()
        assert abs(kept - 0.1 * n) <= 4 * math.sqrt(0.1 * n * 0.9) + 1


CASES = [
    (graph.item_pair_cooccurrence, graph.ITEM_PAIR_COOCCURRENCE_SQL),
    (graph.item_copurchase_components, graph.ITEM_COPURCHASE_COMPONENTS_SQL),
    (graph.shopper_identity_components, graph.SHOPPER_IDENTITY_COMPONENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_graph_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(ShopTables(spark, folder)), sql, folder)


def test_rank_matches_power_iteration(spark):
    # Three baskets made up for the test, plus an item bought alone (a node without edges).
    rows = [(1, 1, 10), (2, 1, 11), (3, 2, 10), (4, 2, 12), (5, 3, 10), (6, 3, 11), (7, 4, 13)]
    oi = spark.createDataFrame(rows, "id long, placed_order_id long, item_id long")
    got = graph.item_copurchase_rank(ShopTables.from_frames(spark, {"order_item": oi})).toPandas()
    nodes = [10, 11, 12, 13]
    w = np.zeros((4, 4))
    for a, b, c in [(0, 1, 2), (0, 2, 1)]:
        w[a, b] = w[b, a] = c
    n, d = 4, 0.85
    r = np.full(n, 1 / n)
    for _ in range(500):
        out = w.sum(1)
        flow = np.array([sum(r[u] * w[u, v] / out[u] for u in range(n) if out[u] > 0) for v in range(n)])
        r = (1 - d) / n + d * (flow + r[out == 0].sum() / n)
    r = r / r.sum()
    by = dict(zip(got["item_id"], got["score"]))
    for i, node in enumerate(nodes):
        assert abs(by[node] - r[i]) < 1e-9
    assert list(got.sort_values("rank")["item_id"])[0] == 10
