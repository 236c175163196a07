"""The four business reports.

* ``top_order_customers`` (report a): the shopper behind each of the highest-value confirmed
  orders, keeping as many orders as a fraction (5%) of all order lines.
* ``slowest_cities`` (report b): the delivery cities with the longest mean dispatch time.
* ``top_spending_customers`` (report c): the shoppers with the highest confirmed spend.
* ``slowest_items`` (report d): every item tied for the longest mean dispatch time.

"Confirmed" means the order has an 'order confirmed' event, whatever came later.  An order's
value pairs each line with each confirmation, so an order confirmed twice counts twice.
Dispatch time runs from a confirmation event to a delivery's actual time, over every pair of
the two; means are exact and rounded to the microsecond with halves away from zero.  Repeated
rows with the same id count once.  Ties in a ranking go to the smaller id.

The reports return ``password`` and ``confirmation_code`` with the shopper's stored columns.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timecols import mean_half_away
from shopflow.operators.order_facts import order_confirmations, order_dispatch, order_lines
from shopflow.operators.ranking import DEFAULT_LOCAL_LIMIT, first_k, positions
from shopflow.sources.tables import ShopTables

SHOPPER_COLUMNS = [
    "id", "first_name", "last_name", "user_name", "password", "time_inserted",
    "confirmation_code", "time_confirmed", "contact_email", "contact_phone", "city_id",
    "address", "delivery_city_id", "delivery_address",
]
ITEM_COLUMNS = ["id", "item_name", "price", "item_photo", "description", "unit_id"]


def lines_of_orders(t: ShopTables) -> DataFrame:
    """Existing orders that have lines, one row each: placed_order_id, customer_id, n_lines,
    value_once."""
    lines = order_lines(t.distinct("order_item", "placed_order_id", "quantity", "price"))
    orders = t["placed_order"].select(F.col("id").alias("placed_order_id"), "customer_id")
    return lines.join(orders, "placed_order_id").select(
        "placed_order_id", "customer_id", "n_lines", "value_once"
    )


def confirmed_order_values(t: ShopTables, per_order: DataFrame | None = None) -> DataFrame:
    """Confirmed orders of ``placed_order`` that have lines: placed_order_id, customer_id and
    value (line prices summed over every line x confirmation pair; NULL if all prices are
    NULL).  ``per_order`` may pass :func:`lines_of_orders` already computed."""
    per_order = per_order if per_order is not None else lines_of_orders(t)
    conf = order_confirmations(t["order_status"], t["status_catalog"])
    j = per_order.join(conf, "placed_order_id")
    return j.select(
        "placed_order_id",
        "customer_id",
        (F.col("value_once") * F.col("n_conf").cast("decimal(20,0)"))
        .cast("decimal(38,2)")
        .alias("value"),
    )


def fraction_of(count: int, fraction: str | Decimal) -> int:
    """``fraction * count`` rounded half away from zero."""
    return int((Decimal(str(fraction)) * count).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def top_order_customers(
    t: ShopTables,
    fraction: str = "0.05",
    basis: str = "lines",
    distinct: bool = False,
    local_limit: int = DEFAULT_LOCAL_LIMIT,
) -> DataFrame:
    """Report a.  k is ``fraction`` of the order lines whose order exists (confirmed or not),
    rounded half away from zero; ``basis='orders'`` counts orders instead.  The first k
    confirmed orders by value (descending, NULL first, then order id) give one shopper row each,
    so a shopper repeats once per kept order; ``distinct=True`` keeps each shopper once."""
    if basis not in ("lines", "orders"):
        raise ValueError("basis must be 'lines' or 'orders'")
    # The per-order line totals feed both the count behind k and the ranking; they are
    # materialised once so the order lines are read and shuffled once.
    per_order = lines_of_orders(t).checkpoint(eager=True)
    if basis == "lines":
        count = per_order.agg(F.sum("n_lines")).first()[0] or 0
    else:
        count = t["placed_order"].count()
    k = fraction_of(int(count), fraction)
    values = confirmed_order_values(t, per_order)
    kept = first_k(
        values,
        [F.desc_nulls_first("value"), F.asc("placed_order_id")],
        k,
        local_limit=local_limit,
    )
    shoppers = t["shopper"].select(*SHOPPER_COLUMNS)
    out = kept.select(F.col("customer_id").alias("id")).join(shoppers, "id")
    out = out.select(*SHOPPER_COLUMNS)
    return out.dropDuplicates(["id"]) if distinct else out


def top_spending_customers(t: ShopTables, k: int = 10) -> DataFrame:
    """Report c: the ``k`` customer ids with the highest confirmed spend (descending, NULL
    first, then id), returned as their shopper rows; the total itself is not returned."""
    totals = confirmed_order_values(t).groupBy("customer_id").agg(F.sum("value").alias("total"))
    kept = first_k(totals, [F.desc_nulls_first("total"), F.asc("customer_id")], k)
    shoppers = t["shopper"].select(*SHOPPER_COLUMNS)
    return kept.select(F.col("customer_id").alias("id")).join(shoppers, "id").select(
        *SHOPPER_COLUMNS
    )


def dispatch_by_delivery_city(t: ShopTables) -> DataFrame:
    """Dispatch pairs of existing orders summed per non-NULL delivery city: pairs, timed,
    sum_us, min_us, max_us."""
    per_order = order_dispatch(t["order_status"], t["status_catalog"], t["delivery"])
    orders = t["placed_order"].select(F.col("id").alias("placed_order_id"), "delivery_city_id")
    j = per_order.join(orders, "placed_order_id").where(F.col("delivery_city_id").isNotNull())
    return j.groupBy("delivery_city_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("timed").alias("timed"),
        F.sum("sum_us").alias("sum_us"),
        F.min("min_us").alias("min_us"),
        F.max("max_us").alias("max_us"),
    )


def slowest_cities(t: ShopTables, k: int = 5, nulls_first: bool = True) -> DataFrame:
    """Report b: the ``k`` delivery cities with the longest mean dispatch time, as stored city
    columns, ``dispatch_time`` (microseconds) and ``rank`` 1..k.  A city whose pairs all lack
    an actual time has a NULL mean and ranks first (``nulls_first=False`` puts it last)."""
    per_city = dispatch_by_delivery_city(t).select(
        F.col("delivery_city_id").alias("id"),
        mean_half_away("sum_us", "timed").alias("dispatch_time"),
    )
    cities = t["city"].select("id", "city_name", "postal_code")
    joined = per_city.join(cities, "id")
    mean_order = F.desc_nulls_first if nulls_first else F.desc_nulls_last
    top = first_k(joined, [mean_order("dispatch_time"), F.asc("id")], k, rank_name="rank")
    return top.select(
        "id", "city_name", "postal_code", "dispatch_time", F.col("rank").cast("int").alias("rank")
    )


def dispatch_by_item(t: ShopTables, require_order: bool = True) -> DataFrame:
    """Dispatch pairs per line item (line x confirmation x delivery of its order), summed per
    item_id: pairs, timed, sum_us.  With ``require_order`` only lines of existing orders
    count."""
    per_order = order_dispatch(t["order_status"], t["status_catalog"], t["delivery"])
    if require_order:
        per_order = per_order.join(
            t["placed_order"].select(F.col("id").alias("placed_order_id")),
            "placed_order_id",
            "left_semi",
        )
    lines = t.distinct("order_item", "placed_order_id", "item_id")
    j = lines.join(per_order, "placed_order_id")
    return j.groupBy("item_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("timed").alias("timed"),
        F.sum("sum_us").alias("sum_us"),
    )


def slowest_items(t: ShopTables) -> DataFrame:
    """Report d: every item whose line-weighted mean dispatch time equals the greatest mean
    over all items; ``dispatch_time`` first, then the stored item columns.  Items without any
    actual delivery time never match."""
    per_item = dispatch_by_item(t).select(
        F.col("item_id").alias("id"), mean_half_away("sum_us", "timed").alias("dispatch_time")
    )
    items = t["item"].select(*ITEM_COLUMNS)
    matched = per_item.join(items, "id")
    # One row: the greatest mean.  Joining on it keeps every tied item.
    top = matched.agg(F.max("dispatch_time").alias("dispatch_time"))
    return matched.join(F.broadcast(top), "dispatch_time").select("dispatch_time", *ITEM_COLUMNS)


def dispatch_time_by_city(t: ShopTables) -> DataFrame:
    """Dispatch pairs (as report b pairs them) summarised for every delivery city with pairs:
    pairs, timed pairs, their exact mean rounded half away from zero, and extremes."""
    g = dispatch_by_delivery_city(t)
    timed = F.col("timed") > 0
    return g.select(
        "delivery_city_id",
        F.col("pairs").cast("long").alias("pairs"),
        F.col("timed").cast("long").alias("timed"),
        mean_half_away("sum_us", "timed").alias("mean_us"),
        F.when(timed, F.col("min_us")).alias("min_us"),
        F.when(timed, F.col("max_us")).alias("max_us"),
    )


def dispatch_time_by_item(t: ShopTables) -> DataFrame:
    """Line-weighted dispatch pairs (as report d pairs them) for every item id that shipped,
    whether or not the item exists: pairs, timed, mean and a gap-free rank by mean (longest
    first, NULL last, then item id)."""
    g = dispatch_by_item(t, require_order=False).select(
        "item_id",
        F.col("pairs").cast("long").alias("pairs"),
        F.col("timed").cast("long").alias("timed"),
        mean_half_away("sum_us", "timed").alias("mean_us"),
    )
    return positions(g, [F.desc_nulls_last("mean_us"), F.asc("item_id")], name="rank")


def dispatch_time_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return dispatch_time_by_city(ShopTables(spark, folder))


def dispatch_time_by_item_job(spark: SparkSession, folder: str) -> DataFrame:
    return dispatch_time_by_item(ShopTables(spark, folder))


def top_order_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_order_customers(ShopTables(spark, folder))


def slowest_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    return slowest_cities(ShopTables(spark, folder))


def top_spending_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_spending_customers(ShopTables(spark, folder))


def slowest_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return slowest_items(ShopTables(spark, folder))
