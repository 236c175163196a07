"""Order and revenue analytics: order values, spend per shopper, revenue by day, hour of week
and city, basket sizes, best sellers and line price checks.

Line revenue counts every distinct order line once.  Lines are reduced to one row per order
(or per item) with map-side partial aggregation before any join, so hot orders, shoppers,
cities or items cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.order_facts import order_confirmations, order_lines
from shopflow.operators.ranking import positions
from shopflow.sources.tables import ShopTables, table_job


def _orders(t: ShopTables, *cols: str) -> DataFrame:
    return t["placed_order"].select(F.col("id").alias("placed_order_id"), *cols)


def order_confirmed_totals(t: ShopTables) -> DataFrame:
    """Every existing order with at least one confirmation: its confirmations, distinct lines,
    value counting each line once and value as the reports weigh it (times confirmations)."""
    conf = order_confirmations(t["order_status"], t["status_catalog"])
    j = conf.join(_orders(t, "customer_id"), "placed_order_id").join(
        order_lines(t.distinct("order_item", "placed_order_id", "quantity", "price")), "placed_order_id", "left"
    )
    return j.select(
        "placed_order_id",
        "customer_id",
        F.col("n_conf").alias("confirmations"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("lines"),
        F.col("value_once").cast("decimal(20,2)").alias("value_once"),
        (F.col("value_once") * F.col("n_conf").cast("decimal(20,0)"))
        .cast("decimal(30,2)")
        .alias("value_weighted"),
        F.col("first_conf").alias("first_confirmed"),
    )


def customer_confirmed_spend(t: ShopTables) -> DataFrame:
    """Per customer id of the orders (whether or not a shopper matches): orders, confirmed
    orders, confirmed spend (each line once), first and last order time, and a gap-free rank
    by spend (descending, then customer id) numbered across the cluster."""
    conf = order_confirmations(t["order_status"], t["status_catalog"]).select(
        "placed_order_id", F.lit(True).alias("confirmed")
    )
    lines = order_lines(t.distinct("order_item", "placed_order_id", "quantity", "price")).select("placed_order_id", "value_once")
    j = _orders(t, "customer_id", "time_placed").join(conf, "placed_order_id", "left").join(
        lines, "placed_order_id", "left"
    )
    per_customer = j.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("confirmed").alias("confirmed_orders"),
        F.coalesce(
            F.sum(F.when(F.col("confirmed"), F.col("value_once"))), F.lit(0)
        ).cast("decimal(20,2)").alias("spend"),
        F.min("time_placed").alias("first_order"),
        F.max("time_placed").alias("last_order"),
    )
    ranked = positions(per_customer, [F.desc("spend"), F.asc("customer_id")], name="rank")
    return ranked.select(
        "customer_id", "orders", "confirmed_orders", "spend", "first_order", "last_order", "rank"
    )


def daily_order_revenue(t: ShopTables) -> DataFrame:
    """Per calendar day of placement: orders, their lines, units and line revenue."""
    j = _orders(t, "time_placed").join(order_lines(t.distinct("order_item", "placed_order_id", "quantity", "price")), "placed_order_id", "left")
    return j.groupBy(F.to_date("time_placed").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(20,3)").alias("units"),
        F.coalesce(F.sum("value_once"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def hour_of_week_order_profile(t: ShopTables) -> DataFrame:
    """Orders and mean order value (0 for an order without priced lines) by ISO weekday
    (1 = Monday) and hour of placement."""
    j = _orders(t, "time_placed").join(
        order_lines(t.distinct("order_item", "placed_order_id", "quantity", "price")).select("placed_order_id", "value_once"),
        "placed_order_id",
        "left",
    )
    g = j.groupBy(
        (F.weekday("time_placed") + 1).alias("weekday"), F.hour("time_placed").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("value_once"), F.lit(0)).alias("_value"),
    )
    return g.select(
        F.col("weekday").cast("int"),
        F.col("hour").cast("int"),
        "orders",
        (F.col("_value").cast("double") / F.col("orders").cast("double")).alias("mean_value"),
    )


def basket_size_distribution(t: ShopTables) -> DataFrame:
    """Orders per line count (0 for orders without lines), share of all orders and cumulative
    share up to that count."""
    j = _orders(t).join(
        order_lines(t.distinct("order_item", "placed_order_id", "quantity", "price")).select("placed_order_id", "n_lines"), "placed_order_id", "left"
    )
    sizes = j.groupBy(F.coalesce("n_lines", F.lit(0)).cast("long").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    # One row per distinct line count: a small frame, so a global window over it is cheap.
    upto = Window.orderBy("lines").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("orders").over(everything).cast("double")
    return sizes.select(
        "lines",
        "orders",
        (F.col("orders").cast("double") / total).alias("share"),
        (F.sum("orders").over(upto).cast("double") / total).alias("cumulative_share"),
    )


def city_revenue_share(t: ShopTables) -> DataFrame:
    """Line revenue per delivery city of the orders (NULL city is one group), the number of
    orders with lines, the share of all revenue, and a rank by revenue (ties by city, NULL
    last)."""
    j = order_lines(t.distinct("order_item", "placed_order_id", "quantity", "price")).join(_orders(t, "delivery_city_id"), "placed_order_id")
    g = j.groupBy("delivery_city_id").agg(
        F.sum("value_once").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )
    # One row per city: bounded by the city table, so a global window is cheap.
    everything = Window.partitionBy(F.lit(1))
    order = Window.orderBy(F.desc("revenue"), F.asc_nulls_last("delivery_city_id"))
    return g.select(
        "delivery_city_id",
        "revenue",
        "orders",
        F.try_divide(
            F.col("revenue").cast("double"), F.sum("revenue").over(everything).cast("double")
        ).alias("share"),
        F.row_number().over(order).cast("long").alias("rank"),
    )


def top_items_per_unit(t: ShopTables, k: int = 3) -> DataFrame:
    """The ``k`` items with the most line revenue within each unit of measure (NULL unit is a
    group), ties by item id."""
    lines = t.distinct("order_item", "item_id", "price")
    items = t["item"].select(F.col("id").alias("item_id"), "unit_id")
    per_item = lines.groupBy("item_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    j = per_item.join(items, "item_id")
    w = Window.partitionBy("unit_id").orderBy(F.desc("revenue"), F.asc("item_id"))
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("unit_id", "rank", "item_id", "revenue", "lines")


def top_items_per_city(t: ShopTables, k: int = 5) -> DataFrame:
    """The ``k`` items with the most units ordered in each delivery city, ties by item id."""
    lines = t.distinct("order_item", "placed_order_id", "item_id", "quantity")
    orders = _orders(t, "delivery_city_id").where(F.col("delivery_city_id").isNotNull())
    # Units per (order, item) first: one row per pair before the join to orders.
    per_order_item = lines.groupBy("placed_order_id", "item_id").agg(
        F.sum("quantity").alias("units")
    )
    per_city_item = per_order_item.join(orders, "placed_order_id").groupBy(
        "delivery_city_id", "item_id"
    ).agg(F.sum("units").cast("decimal(20,3)").alias("units"))
    w = Window.partitionBy("delivery_city_id").orderBy(F.desc("units"), F.asc("item_id"))
    ranked = per_city_item.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("delivery_city_id", "rank", "item_id", "units")


def line_price_audit(t: ShopTables) -> DataFrame:
    """Lines of known items whose stored total is NULL or differs from quantity x unit price
    rounded half away from zero to cents."""
    lines = t["order_item"].select(F.col("id").alias("order_item_id"), "item_id", "quantity", "price")
    items = t["item"].select(F.col("id").alias("item_id"), F.col("price").alias("unit_price"))
    j = lines.join(items, "item_id")
    expected = F.round(F.col("quantity") * F.col("unit_price"), 2).cast("decimal(21,2)")
    j = j.withColumn("expected", expected)
    out = j.where(F.col("price").isNull() | (F.col("price") != F.col("expected")))
    return out.select(
        "order_item_id",
        "item_id",
        "quantity",
        "price",
        "expected",
        (F.col("price") - F.col("expected")).cast("decimal(22,2)").alias("diff"),
    )


_job = table_job


order_confirmed_totals_job = _job(order_confirmed_totals)
customer_confirmed_spend_job = _job(customer_confirmed_spend)
daily_order_revenue_job = _job(daily_order_revenue)
hour_of_week_order_profile_job = _job(hour_of_week_order_profile)
basket_size_distribution_job = _job(basket_size_distribution)
city_revenue_share_job = _job(city_revenue_share)
top_items_per_unit_job = _job(top_items_per_unit)
top_items_per_city_job = _job(top_items_per_city)
line_price_audit_job = _job(line_price_audit)


# The same answers stated in SQL (DuckDB dialect) over the business tables registered as views
# under their names; tests compare each job with its statement.

ORDER_CONFIRMED_TOTALS_SQL = """
WITH os AS (SELECT DISTINCT * FROM order_status),
oi AS (SELECT DISTINCT * FROM order_item),
conf AS (
    SELECT os.placed_order_id, COUNT(DISTINCT os.id) AS confirmations,
           MIN(os.status_time) AS first_confirmed
    FROM os JOIN status_catalog s ON os.status_catalog_id = s.id
    WHERE s.status_name = 'order confirmed'
    GROUP BY os.placed_order_id),
lines AS (
    SELECT placed_order_id, COUNT(DISTINCT id) AS lines, SUM(price) AS value_once
    FROM oi GROUP BY placed_order_id)
SELECT p.id AS placed_order_id, p.customer_id, c.confirmations,
       CAST(COALESCE(l.lines, 0) AS BIGINT) AS lines,
       CAST(l.value_once AS DECIMAL(20,2)) AS value_once,
       CAST(l.value_once * c.confirmations AS DECIMAL(30,2)) AS value_weighted,
       c.first_confirmed
FROM placed_order p JOIN conf c ON c.placed_order_id = p.id
LEFT JOIN lines l ON l.placed_order_id = p.id
"""

CUSTOMER_CONFIRMED_SPEND_SQL = """
WITH os AS (SELECT DISTINCT * FROM order_status),
oi AS (SELECT DISTINCT * FROM order_item),
confirmed AS (
    SELECT DISTINCT os.placed_order_id
    FROM os JOIN status_catalog s ON os.status_catalog_id = s.id
    WHERE s.status_name = 'order confirmed'),
per_customer AS (
    SELECT p.customer_id,
           COUNT(DISTINCT p.id) AS orders,
           COUNT(DISTINCT CASE WHEN c.placed_order_id IS NOT NULL THEN p.id END)
               AS confirmed_orders,
           CAST(COALESCE(SUM(CASE WHEN c.placed_order_id IS NOT NULL THEN oi.price END), 0)
                AS DECIMAL(20,2)) AS spend,
           MIN(p.time_placed) AS first_order,
           MAX(p.time_placed) AS last_order
    FROM placed_order p
    LEFT JOIN confirmed c ON c.placed_order_id = p.id
    LEFT JOIN oi ON oi.placed_order_id = p.id
    GROUP BY p.customer_id)
SELECT *, row_number() OVER (ORDER BY spend DESC, customer_id) AS rank FROM per_customer
"""

DAILY_ORDER_REVENUE_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item)
SELECT CAST(p.time_placed AS DATE) AS day,
       COUNT(DISTINCT p.id) AS orders,
       COUNT(oi.id) AS lines,
       CAST(COALESCE(SUM(oi.quantity), 0) AS DECIMAL(20,3)) AS units,
       CAST(COALESCE(SUM(oi.price), 0) AS DECIMAL(20,2)) AS revenue
FROM placed_order p LEFT JOIN oi ON oi.placed_order_id = p.id
GROUP BY 1
"""

HOUR_OF_WEEK_ORDER_PROFILE_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
vals AS (
    SELECT p.id, p.time_placed, COALESCE(SUM(oi.price), 0) AS value
    FROM placed_order p LEFT JOIN oi ON oi.placed_order_id = p.id
    GROUP BY p.id, p.time_placed)
SELECT CAST(isodow(time_placed) AS INTEGER) AS weekday,
       CAST(hour(time_placed) AS INTEGER) AS hour,
       COUNT(*) AS orders,
       CAST(SUM(value) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean_value
FROM vals GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
sizes AS (
    SELECT p.id, COUNT(oi.id) AS lines
    FROM placed_order p LEFT JOIN oi ON oi.placed_order_id = p.id
    GROUP BY p.id),
counts AS (SELECT lines, COUNT(*) AS orders FROM sizes GROUP BY lines)
SELECT lines, orders,
       CAST(orders AS DOUBLE) / CAST(SUM(orders) OVER () AS DOUBLE) AS share,
       CAST(SUM(orders) OVER (ORDER BY lines) AS DOUBLE) / CAST(SUM(orders) OVER () AS DOUBLE)
           AS cumulative_share
FROM counts
"""

CITY_REVENUE_SHARE_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
g AS (
    SELECT p.delivery_city_id, CAST(SUM(oi.price) AS DECIMAL(20,2)) AS revenue,
           COUNT(DISTINCT p.id) AS orders
    FROM oi JOIN placed_order p ON p.id = oi.placed_order_id
    GROUP BY p.delivery_city_id)
SELECT delivery_city_id, revenue, orders,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS share,
       row_number() OVER (ORDER BY revenue DESC, delivery_city_id ASC NULLS LAST) AS rank
FROM g
"""

TOP_ITEMS_PER_UNIT_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
per_item AS (
    SELECT i.id AS item_id, i.unit_id,
           CAST(COALESCE(SUM(oi.price), 0) AS DECIMAL(20,2)) AS revenue,
           COUNT(DISTINCT oi.id) AS lines
    FROM oi JOIN item i ON i.id = oi.item_id
    GROUP BY i.id, i.unit_id),
ranked AS (
    SELECT unit_id,
           CAST(row_number() OVER (PARTITION BY unit_id ORDER BY revenue DESC, item_id)
                AS INTEGER) AS rank,
           item_id, revenue, lines
    FROM per_item)
SELECT * FROM ranked WHERE rank <= 3
"""

TOP_ITEMS_PER_CITY_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
g AS (
    SELECT p.delivery_city_id, oi.item_id, CAST(SUM(oi.quantity) AS DECIMAL(20,3)) AS units
    FROM oi JOIN placed_order p ON p.id = oi.placed_order_id
    WHERE p.delivery_city_id IS NOT NULL
    GROUP BY 1, 2),
ranked AS (
    SELECT delivery_city_id,
           CAST(row_number() OVER (PARTITION BY delivery_city_id ORDER BY units DESC, item_id)
                AS INTEGER) AS rank,
           item_id, units
    FROM g)
SELECT * FROM ranked WHERE rank <= 5
"""

LINE_PRICE_AUDIT_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
e AS (
    SELECT oi.id AS order_item_id, oi.item_id, oi.quantity, oi.price,
           CAST(round(oi.quantity * i.price, 2) AS DECIMAL(21,2)) AS expected
    FROM oi JOIN item i ON i.id = oi.item_id)
SELECT order_item_id, item_id, quantity, price, expected,
       CAST(price - expected AS DECIMAL(22,2)) AS diff
FROM e WHERE price IS NULL OR price <> expected
"""
