"""Shopper analytics: recency-frequency-monetary scores, sign-up cohorts, gaps between
orders, and repeated accounts, cities, items and rotated employee rows.

Rankings over all shoppers and per-shopper order sequences use cluster-wide numbering
(:func:`shopflow.operators.ranking.positions`) instead of a window per shopper, so a shopper
with a very large share of all orders is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import (
    EMPLOYEE_CODE_PATTERN,
    normalise_email,
    normalise_name,
    without_space,
)
from shopflow.functions.timecols import MICROS_PER_DAY, micros_between, ts_literal
from shopflow.operators.order_facts import order_lines
from shopflow.operators.ranking import positions
from shopflow.sources.tables import ShopTables, table_job

AS_OF = dt.datetime(2026, 12, 1)


def _with_count(df: DataFrame, name: str = "_count") -> DataFrame:
    """Add the row count of ``df`` to every row (a one-row aggregate joined on a constant)."""
    total = df.agg(F.count(F.lit(1)).alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def customer_rfm(t: ShopTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per customer id of the orders: whole days since the latest order, distinct orders and
    line revenue, each with a 1-5 quintile score (recent, frequent, big spenders score 5)."""
    lines = order_lines(t.distinct("order_item", "placed_order_id", "quantity", "price")).select("placed_order_id", "value_once")
    orders = t["placed_order"].select(
        F.col("id").alias("placed_order_id"), "customer_id", "time_placed"
    )
    per_customer = orders.join(lines, "placed_order_id", "left").groupBy("customer_id").agg(
        F.max("time_placed").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("value_once"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
    )
    rfm = per_customer.select(
        "customer_id",
        F.floor(micros_between("_last", ts_literal(as_of)) / F.lit(MICROS_PER_DAY))
        .cast("int")
        .alias("recency_days"),
        "frequency",
        "monetary",
    )
    rfm = _with_count(rfm)
    for score, order in (
        ("r_score", F.desc("recency_days")),
        ("f_score", F.asc("frequency")),
        ("m_score", F.asc("monetary")),
    ):
        rfm = positions(rfm, [order, F.asc("customer_id")], name="_rank")
        rfm = rfm.withColumn(
            score,
            (F.expr("(5 * (_rank - 1)) div _count") + 1).cast("int"),
        ).drop("_rank")
    return rfm.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def signup_cohort_retention(t: ShopTables) -> DataFrame:
    """Per sign-up month and months since: cohort size, shoppers of the cohort who ordered in
    that month, and their share."""
    shoppers = t["shopper"].select(
        F.col("id").alias("customer_id"),
        F.trunc("time_inserted", "month").alias("cohort"),
    )
    sizes = shoppers.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    orders = t["placed_order"].select("customer_id", F.trunc("time_placed", "month").alias("_m"))
    j = orders.join(shoppers, "customer_id").select(
        "customer_id",
        "cohort",
        F.months_between("_m", "cohort").cast("int").alias("month_offset"),
    ).where(F.col("month_offset") >= 0)
    active = (
        j.groupBy("cohort", "month_offset", "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort").select(
        "cohort",
        "month_offset",
        "cohort_size",
        "active",
        (F.col("active").cast("double") / F.col("cohort_size").cast("double")).alias("share"),
    )


def customer_order_gaps(t: ShopTables) -> DataFrame:
    """Per order: its place in the shopper's order sequence (by time, then id), the time since
    the shopper's previous order, and the shopper's lower median gap."""
    orders = t["placed_order"].select(
        "customer_id", F.col("id").alias("placed_order_id"), "time_placed"
    )
    numbered = positions(
        orders, [F.asc("customer_id"), F.asc("time_placed"), F.asc("placed_order_id")], "_pos"
    )
    firsts = numbered.groupBy("customer_id").agg(F.min("_pos").alias("_first"))
    previous = numbered.select(
        (F.col("_pos") + 1).alias("_pos"),
        F.col("customer_id").alias("_prev_customer"),
        F.col("time_placed").alias("_prev_time"),
    )
    seq = numbered.join(firsts, "customer_id").join(previous, "_pos", "left").select(
        "customer_id",
        "placed_order_id",
        (F.col("_pos") - F.col("_first") + 1).cast("int").alias("seq"),
        F.when(
            F.col("_prev_customer") == F.col("customer_id"),
            micros_between("_prev_time", "time_placed"),
        ).alias("gap_us"),
    )
    gaps = seq.where(F.col("gap_us").isNotNull()).select("customer_id", "gap_us", "placed_order_id")
    gap_pos = positions(
        gaps, [F.asc("customer_id"), F.asc("gap_us"), F.asc("placed_order_id")], "_gpos"
    )
    bounds = gap_pos.groupBy("customer_id").agg(
        F.min("_gpos").alias("_gfirst"), F.count(F.lit(1)).alias("_m")
    )
    medians = gap_pos.join(bounds, "customer_id").where(
        F.col("_gpos") - F.col("_gfirst") + 1 == F.expr("(_m + 1) div 2")
    ).select("customer_id", F.col("gap_us").alias("median_gap_us"))
    return seq.join(medians, "customer_id", "left").select(
        "customer_id", "placed_order_id", "seq", "gap_us", "median_gap_us"
    )


def duplicate_customer_accounts(t: ShopTables) -> DataFrame:
    """E-mail addresses (ignoring case and surrounding spaces) held by two or more shopper
    accounts: the address, the number of accounts, the lowest id as keeper and all ids."""
    s = t["shopper"].select("id", normalise_email(F.col("contact_email")).alias("email")).where(
        F.col("email").isNotNull()
    )
    g = s.groupBy("email").agg(
        F.count_distinct("id").alias("accounts"),
        F.min("id").alias("keeper_id"),
        F.array_sort(F.collect_set("id")).alias("ids"),
    )
    return g.where(F.col("accounts") >= 2)


def duplicate_city_names(t: ShopTables) -> DataFrame:
    """City names (ignoring case and spacing) shared by two or more city rows: the name, the
    number of cities, their ids and the number of distinct postal codes."""
    c = t["city"].select(
        "id",
        normalise_name(F.col("city_name")).alias("name"),
        without_space(F.col("postal_code")).alias("_postal"),
    )
    g = c.groupBy("name").agg(
        F.count(F.lit(1)).alias("cities"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count_distinct("_postal").alias("postal_codes"),
    )
    return g.where(F.col("cities") >= 2).where(F.col("name").isNotNull())


def duplicate_item_listings(t: ShopTables) -> DataFrame:
    """Item names (ignoring case and spacing) listed under two or more ids: the ids, their
    lowest and highest price, and the order lines pointing at any of them."""
    per_item_lines = t.distinct("order_item", "item_id").groupBy("item_id").agg(F.count(F.lit(1)).alias("_lines"))
    items = t["item"].select(
        "id", normalise_name(F.col("item_name")).alias("name"), "price"
    ).join(per_item_lines.withColumnRenamed("item_id", "id"), "id", "left")
    g = items.groupBy("name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
    )
    return g.where(F.col("listings") >= 2).where(F.col("name").isNotNull())


def repair_rotated_employees(t: ShopTables) -> DataFrame:
    """Put rotated employee values back: where last_name is an employee code and
    employee_code is not, the code moves back from last_name, the first name from
    employee_code and the surname from first_name."""
    e = t["employee"]
    rotated = e["last_name"].rlike(EMPLOYEE_CODE_PATTERN) & ~F.coalesce(
        e["employee_code"].rlike(EMPLOYEE_CODE_PATTERN), F.lit(False)
    )
    rotated = F.coalesce(rotated, F.lit(False))
    return e.select(
        "id",
        F.when(rotated, e["last_name"]).otherwise(e["employee_code"]).alias("employee_code"),
        F.when(rotated, e["employee_code"]).otherwise(e["first_name"]).alias("first_name"),
        F.when(rotated, e["first_name"]).otherwise(e["last_name"]).alias("last_name"),
        rotated.alias("repaired"),
    )


def resolve_city_by_name(t: ShopTables) -> DataFrame:
    """Look up each distinct name (the city names plus shoppers' surnames, to exercise misses):
    the lowest city id with exactly that name, or NULL, and how many cities carry it."""
    cities = t["city"].groupBy(F.col("city_name").alias("name")).agg(
        F.min("id").alias("city_id"), F.count(F.lit(1)).alias("matches")
    )
    names = (
        t["city"].select(F.col("city_name").alias("name"))
        .unionByName(t["shopper"].select(F.col("last_name").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.join(cities, "name", "left").select(
        "name", "city_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )


def reorder_interval_by_item(t: ShopTables) -> DataFrame:
    """Per item: the shoppers who ordered it at least twice, and the median of their mean days
    between two such orders.

    The median comes from cluster-wide positions, so an item that most shoppers buy isn't sorted
    in one task."""
    orders = t["placed_order"].select(F.col("id").alias("placed_order_id"), "customer_id", "time_placed")
    # Copies of a line and further lines of the item fall together here.
    baskets = t.raw("order_item").select("placed_order_id", "item_id").distinct()
    span = micros_between(F.min("time_placed"), F.max("time_placed"))
    intervals = (
        baskets.join(orders, "placed_order_id")
        .groupBy("item_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"), span.alias("_span"))
        .where(F.col("_orders") >= 2)
        .select("item_id", "customer_id", (F.col("_span") / (F.col("_orders") - 1) / F.lit(86_400e6)).alias("_days"))
    )
    placed = positions(intervals, [F.asc("item_id"), F.asc("_days"), F.asc("customer_id")], "_pos")
    bounds = placed.groupBy("item_id").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("shoppers"))
    middle = F.col("_pos") - F.col("_first")
    return (
        placed.join(bounds, "item_id")
        .where(middle.between(F.expr("(shoppers - 1) div 2"), F.expr("shoppers div 2")))
        .groupBy("item_id", "shoppers")
        .agg(F.avg("_days").alias("typical_days"))
    )


_job = table_job


customer_rfm_job = _job(customer_rfm)
signup_cohort_retention_job = _job(signup_cohort_retention)
customer_order_gaps_job = _job(customer_order_gaps)
duplicate_customer_accounts_job = _job(duplicate_customer_accounts)
duplicate_city_names_job = _job(duplicate_city_names)
duplicate_item_listings_job = _job(duplicate_item_listings)
repair_rotated_employees_job = _job(repair_rotated_employees)
resolve_city_by_name_job = _job(resolve_city_by_name)
reorder_interval_by_item_job = _job(reorder_interval_by_item)


# The same answers stated in SQL (DuckDB dialect) over the business tables registered as views
# under their names; tests compare each job with its statement.

CUSTOMER_RFM_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
c AS (
    SELECT p.customer_id, MAX(p.time_placed) AS last, COUNT(DISTINCT p.id) AS frequency,
           CAST(COALESCE(SUM(oi.price), 0) AS DECIMAL(20,2)) AS monetary
    FROM placed_order p LEFT JOIN oi ON oi.placed_order_id = p.id
    GROUP BY p.customer_id),
r AS (
    SELECT customer_id,
           CAST(floor((epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(last))
                      / 86400000000.0) AS INTEGER) AS recency_days,
           frequency, monetary
    FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST((5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1))
            // COUNT(*) OVER () + 1 AS INTEGER) AS r_score,
       CAST((5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1))
            // COUNT(*) OVER () + 1 AS INTEGER) AS f_score,
       CAST((5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1))
            // COUNT(*) OVER () + 1 AS INTEGER) AS m_score
FROM r
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH s AS (SELECT id, CAST(date_trunc('month', time_inserted) AS DATE) AS cohort FROM shopper),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM s GROUP BY cohort),
o AS (
    SELECT s.cohort, p.customer_id,
           CAST((year(p.time_placed) * 12 + month(p.time_placed))
                - (year(s.cohort) * 12 + month(s.cohort)) AS INTEGER) AS month_offset
    FROM placed_order p JOIN s ON s.id = p.customer_id),
a AS (
    SELECT cohort, month_offset, COUNT(DISTINCT customer_id) AS active
    FROM o WHERE month_offset >= 0 GROUP BY cohort, month_offset)
SELECT a.cohort, a.month_offset, sizes.cohort_size, a.active,
       CAST(a.active AS DOUBLE) / CAST(sizes.cohort_size AS DOUBLE) AS share
FROM a JOIN sizes ON sizes.cohort = a.cohort
"""

CUSTOMER_ORDER_GAPS_SQL = """
WITH o AS (
    SELECT customer_id, id AS placed_order_id, time_placed,
           row_number() OVER (PARTITION BY customer_id ORDER BY time_placed, id) AS seq,
           epoch_us(time_placed)
             - epoch_us(lag(time_placed) OVER (PARTITION BY customer_id ORDER BY time_placed, id))
             AS gap_us
    FROM placed_order),
g AS (
    SELECT customer_id, gap_us,
           row_number() OVER (PARTITION BY customer_id ORDER BY gap_us, placed_order_id) AS rn,
           COUNT(*) OVER (PARTITION BY customer_id) AS m
    FROM o WHERE gap_us IS NOT NULL),
med AS (SELECT customer_id, gap_us AS median_gap_us FROM g WHERE rn = (m + 1) // 2)
SELECT o.customer_id, o.placed_order_id, CAST(o.seq AS INTEGER) AS seq, o.gap_us,
       med.median_gap_us
FROM o LEFT JOIN med ON med.customer_id = o.customer_id
"""

DUPLICATE_CUSTOMER_ACCOUNTS_SQL = """
WITH s AS (
    SELECT id, lower(regexp_replace(contact_email, '^\\s+|\\s+$', '', 'g')) AS email
    FROM shopper WHERE contact_email IS NOT NULL)
SELECT email, COUNT(DISTINCT id) AS accounts, MIN(id) AS keeper_id,
       list_sort(list(DISTINCT id)) AS ids
FROM s GROUP BY email HAVING COUNT(DISTINCT id) >= 2
"""

DUPLICATE_CITY_NAMES_SQL = """
WITH c AS (
    SELECT id,
           lower(regexp_replace(regexp_replace(city_name, '^\\s+|\\s+$', '', 'g'),
                                '\\s+', ' ', 'g')) AS name,
           regexp_replace(postal_code, '\\s', '', 'g') AS postal
    FROM city)
SELECT name, COUNT(*) AS cities, list_sort(list(id)) AS ids,
       COUNT(DISTINCT postal) AS postal_codes
FROM c WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2
"""

DUPLICATE_ITEM_LISTINGS_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_item),
i AS (
    SELECT id,
           lower(regexp_replace(regexp_replace(item_name, '^\\s+|\\s+$', '', 'g'),
                                '\\s+', ' ', 'g')) AS name,
           price
    FROM item),
g AS (
    SELECT name, COUNT(*) AS listings, list_sort(list(id)) AS ids,
           MIN(price) AS min_price, MAX(price) AS max_price
    FROM i WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2)
SELECT g.name, g.listings, g.ids, g.min_price, g.max_price,
       (SELECT COUNT(DISTINCT oi.id) FROM oi JOIN i ON i.id = oi.item_id WHERE i.name = g.name)
           AS lines
FROM g
"""

REPAIR_ROTATED_EMPLOYEES_SQL = """
WITH e AS (
    SELECT *,
           COALESCE(regexp_full_match(last_name, 'EMP_C[0-9]+')
                    AND NOT COALESCE(regexp_full_match(employee_code, 'EMP_C[0-9]+'), false),
                    false) AS rot
    FROM employee)
SELECT id,
       CASE WHEN rot THEN last_name ELSE employee_code END AS employee_code,
       CASE WHEN rot THEN employee_code ELSE first_name END AS first_name,
       CASE WHEN rot THEN first_name ELSE last_name END AS last_name,
       rot AS repaired
FROM e
"""

RESOLVE_CITY_BY_NAME_SQL = """
WITH names AS (
    SELECT city_name AS name FROM city WHERE city_name IS NOT NULL
    UNION
    SELECT last_name FROM shopper WHERE last_name IS NOT NULL),
c AS (SELECT city_name, MIN(id) AS city_id, COUNT(*) AS matches FROM city GROUP BY city_name)
SELECT n.name, c.city_id, CAST(COALESCE(c.matches, 0) AS BIGINT) AS matches
FROM names n LEFT JOIN c ON c.city_name = n.name
"""

REORDER_INTERVAL_BY_ITEM_SQL = """
WITH b AS (
    SELECT DISTINCT l.item_id, p.customer_id, p.id, p.time_placed
    FROM order_item l JOIN placed_order p ON p.id = l.placed_order_id),
i AS (
    SELECT item_id, customer_id,
           (epoch_us(MAX(time_placed)) - epoch_us(MIN(time_placed))) / (COUNT(*) - 1) / 86400e6 AS days
    FROM b GROUP BY item_id, customer_id HAVING COUNT(*) >= 2)
SELECT item_id, COUNT(*) AS shoppers, MEDIAN(days) AS typical_days
FROM i GROUP BY item_id
"""
