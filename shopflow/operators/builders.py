"""Synthetic shop data, generated as Spark jobs.

Each builder turns a row-at-a-time generation loop into table operators: ``spark.range`` makes
the new rows, vocabularies taken from existing tables are numbered across the cluster and
joined on a drawn number, weighted choices use the exact chances of
:mod:`shopflow.operators.sampling`, and order histories and lines are expanded with arrays and
``posexplode``.  Every draw is keyed by seed, purpose and row id, so results do not depend on
partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.functions.keyed_random import keyed_hex, keyed_int, keyed_uniform
from shopflow.functions.timecols import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    add_micros,
    micros_between,
    ts_literal,
)
from shopflow.operators.ranking import number_in_place, positions
from shopflow.operators.sampling import (
    attach_one_row,
    inverse_rate_chances,
    pick_by_chance,
    pick_uniform,
    price_bias_chances,
    scaled_max_chances,
)
from shopflow.session import checkpoint_dir
from shopflow.sources.runs import new_run_folder
from shopflow.sources.tables import ShopTables, table_path

AS_OF = dt.datetime(2026, 12, 1)
DEFAULT_SEED = 42


def _span_draw(seed: int, salt: str, span_us: Column | int, *keys) -> Column:
    """A uniform number of microseconds in [0, span)."""
    span = span_us if isinstance(span_us, Column) else F.lit(span_us)
    return F.floor(keyed_uniform(seed, salt, *keys) * span).cast("long")


def _vocabulary(df: DataFrame, value: Column, name: str, order_key: str = "id") -> DataFrame:
    """One entry per row of ``df`` (repeats weigh), ordered by the row's key."""
    return df.select(F.col(order_key).alias(f"_{name}_key"), value.alias(name)).where(
        F.col(name).isNotNull()
    )


# Staging table and column that hold a vocabulary in a freshly installed shop.
STAGED_PEOPLE = {
    "first_name": ("first_name", "name"),
    "last_name": ("last_name", "name"),
    "contact_phone": ("phone_number_aux", "number"),
    "street": ("street_aux", "name"),
}


def people_vocabulary(t: ShopTables, kind: str, name: str | None = None) -> DataFrame:
    """First names, last names, phones or streets to draw from, in a column ``name``: the staged
    seed lines if ``t`` has them (:func:`shopflow.sources.install.installed_shop`), else those of
    its shoppers."""
    table, column = STAGED_PEOPLE[kind]
    if table in t.frames:
        return _vocabulary(t.frames[table], F.col(column), name or kind, "line")
    value = F.regexp_replace("address", r"^[0-9]+ ", "") if kind == "street" else F.col(kind)
    return _vocabulary(t["shopper"], value, name or kind)


def _pick(rows: DataFrame, vocab: DataFrame, name: str, seed: int, salt: str) -> DataFrame:
    key = f"_{name}_key"
    return pick_uniform(rows, ["id"], vocab, [F.asc(key)], seed, salt).drop(key)


def lowest_city_id_by_name(city: DataFrame) -> DataFrame:
    """city id -> the lowest id of a city with exactly the same name."""
    lowest = city.groupBy("city_name").agg(F.min("id").alias("resolved_id"))
    return city.select("id", "city_name").join(lowest, "city_name").select("id", "resolved_id")


def city_weights(t: ShopTables) -> DataFrame:
    """Every city with its population weight: the staged census if ``t`` has it, else the number
    of its shoppers (0 allowed)."""
    if "city_aux" in t.frames:
        return t.frames["city_aux"].select(F.col("line").alias("id"), F.col("population").cast("long"))
    counts = t["shopper"].groupBy(F.col("city_id").alias("id")).agg(
        F.count(F.lit(1)).alias("population")
    )
    return t["city"].select("id").join(counts, "id", "left").select(
        "id", F.coalesce("population", F.lit(0)).cast("long").alias("population")
    )


def build_customers(
    t: ShopTables, n: int, seed: int = DEFAULT_SEED, as_of: dt.datetime = AS_OF, first_id: int = 1
) -> DataFrame:
    """``n`` synthetic shoppers with ids from ``first_id`` (1..n by default) with names, tokens, contact data, a home city drawn
    by the scaled-max rule over shopper counts per city, and each one's order-rate weight."""
    spark = t.spark
    rows = spark.range(first_id, first_id + n)
    rows = _pick(rows, people_vocabulary(t, "first_name"), "first_name", seed, "first_name")
    rows = _pick(rows, people_vocabulary(t, "last_name"), "last_name", seed, "last_name")
    rows = _pick(rows, people_vocabulary(t, "contact_phone"), "contact_phone", seed, "phone")
    rows = _pick(rows, people_vocabulary(t, "street"), "street", seed, "street")
    chances = scaled_max_chances(city_weights(t), "id", "population").withColumnRenamed(
        "id", "_city"
    )
    rows = pick_by_chance(rows, ["id"], chances, "_city", seed, "city")
    resolved = lowest_city_id_by_name(t["city"]).withColumnRenamed("id", "_city")
    rows = rows.join(resolved, "_city", "left")
    clock = ts_literal(as_of)
    ten_months = micros_between(F.add_months(F.to_date(clock), -10).cast("timestamp_ntz"), clock)
    inserted = add_micros(clock, -_span_draw(seed, "time_inserted", ten_months, "id"))
    i = F.col("id")
    address = F.concat(
        (F.round(keyed_uniform(seed, "house", "id") * 100) + 100).cast("int").cast("string"),
        F.lit(" "),
        F.col("street"),
    )
    out = rows.select(
        "id",
        "first_name",
        "last_name",
        F.concat("first_name", "last_name", i.cast("string")).alias("user_name"),
        keyed_hex(seed, "password", 8, "id").alias("password"),
        inserted.alias("time_inserted"),
        keyed_hex(seed, "confirmation_code", 4, "id").alias("confirmation_code"),
        F.col("resolved_id").alias("city_id"),
        address.alias("address"),
        "contact_phone",
        F.concat("first_name", "last_name", (i * 10).cast("string"), F.lit("@gmail.com")).alias(
            "contact_email"
        ),
    )
    out = out.withColumn(
        "time_confirmed",
        add_micros("time_inserted", _span_draw(seed, "time_confirmed", MICROS_PER_HOUR, "id")),
    )
    return out.select(
        "id", "first_name", "last_name", "user_name", "password", "time_inserted",
        "confirmation_code", "time_confirmed", "contact_email", "contact_phone", "city_id",
        "address", F.col("city_id").alias("delivery_city_id"),
        F.col("address").alias("delivery_address"),
        (F.lit(100.0) + keyed_uniform(seed, "placed_orders_rate", "id") * 800.0).alias(
            "placed_orders_rate"
        ),
    )


def item_vocabularies(t: ShopTables) -> tuple[DataFrame, DataFrame]:
    """Products (name up to its last space, unit name) of items with a unit, and brands (the
    trimmed last word of each item name), one entry per item; the staged products and brands if
    ``t`` has them."""
    if "item_aux" in t.frames:
        return (
            t.frames["item_aux"].where("unit IS NOT NULL").select(
                F.col("line").alias("_product_key"), F.col("name").alias("product"), F.col("unit").alias("unit_name")
            ),
            t.frames["brand_aux"].select(F.col("line").alias("_brand_key"), F.col("name").alias("brand")),
        )
    items = t["item"]
    units = t["unit"].select(F.col("id").alias("unit_id"), "unit_name")
    name = F.col("item_name")
    product = F.when(F.instr(name, " ") > 0, F.regexp_extract(name, r"^(.*) [^ ]*$", 1)).otherwise(name)
    products = items.join(units, "unit_id").select(
        F.col("id").alias("_product_key"), product.alias("product"), "unit_name"
    )
    brand = F.regexp_extract(F.trim(name), r"([^ ]*)$", 1)
    brands = items.select(F.col("id").alias("_brand_key"), brand.alias("brand"))
    return products, brands


def build_items(
    t: ShopTables, n: int, seed: int = DEFAULT_SEED, first_id: int = 1, first_unit_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """``n`` synthetic items with ids from ``first_id`` named product plus brand, priced
    uniformly in [0.10, 100.00], with the product's unit; returns (items, units), units
    numbered from ``first_unit_id`` in order of first use by item id."""
    products, brands = item_vocabularies(t)
    rows = t.spark.range(first_id, first_id + n)
    rows = pick_uniform(rows, ["id"], products, [F.asc("_product_key")], seed, "product")
    rows = pick_uniform(rows, ["id"], brands, [F.asc("_brand_key")], seed, "brand")
    price = F.round(F.lit(0.1) + keyed_uniform(seed, "price", "id") * F.lit(99.9), 2).cast(
        "decimal(10,2)"
    )
    items = rows.select(
        "id",
        F.concat_ws(" ", "product", "brand").alias("item_name"),
        price.alias("price"),
        "unit_name",
    )
    first_use = items.where(F.col("unit_name").isNotNull()).groupBy("unit_name").agg(
        F.min("id").alias("_first")
    )
    units = positions(
        first_use, [F.asc("_first"), F.asc("unit_name")], name="unit_id", start=first_unit_id
    ).select(
        F.col("unit_id").alias("id"), "unit_name", F.lit(None).cast("string").alias("unit_short")
    )
    out = items.join(
        units.select(F.col("id").alias("unit_id"), "unit_name"), "unit_name", "left"
    ).select(
        "id",
        "item_name",
        "price",
        F.lit(None).cast("string").alias("item_photo"),
        F.lit(None).cast("string").alias("description"),
        "unit_id",
    )
    return out, units


def build_employees(
    t: ShopTables, n: int = 10, seed: int = DEFAULT_SEED, fix_defects: bool = False,
    first_id: int = 1,
) -> DataFrame:
    """``n`` employees ``id`` 1..n with codes ``EMP_C<i>``.  By default the columns keep the
    rotated order the shop's generator has always written (the code column holds the first
    name, first name the surname, surname the code); ``fix_defects=True`` aligns them."""
    rows = t.spark.range(first_id, first_id + n)
    rows = _pick(rows, people_vocabulary(t, "first_name", "f"), "f", seed, "employee_first")
    rows = _pick(rows, people_vocabulary(t, "last_name", "s"), "s", seed, "employee_last")
    code = F.concat(F.lit("EMP_C"), F.col("id").cast("string"))
    if fix_defects:
        cols = [code.alias("employee_code"), F.col("f").alias("first_name"), F.col("s").alias("last_name")]
    else:
        cols = [F.col("f").alias("employee_code"), F.col("s").alias("first_name"), code.alias("last_name")]
    return rows.select("id", *cols)


def order_rates(t: ShopTables, seed: int = DEFAULT_SEED) -> DataFrame:
    """Shoppers who can receive orders (with a delivery city and address) and their order
    rate, uniform in [100, 900)."""
    s = t["shopper"].where(
        F.col("delivery_city_id").isNotNull() & F.col("delivery_address").isNotNull()
    )
    return s.withColumn(
        "placed_orders_rate", F.lit(100.0) + keyed_uniform(seed, "placed_orders_rate", "id") * 800.0
    )


def build_orders(
    t: ShopTables, n: int, seed: int = DEFAULT_SEED, as_of: dt.datetime = AS_OF,
    customers: DataFrame | None = None,
    first_id: int = 1,
) -> DataFrame:
    """``n`` orders with ids from ``first_id``, each for the customer with the least ``U * rate``, shipped to
    that customer's delivery address at a uniform time between sign-up and ``as_of``."""
    cands = customers if customers is not None else order_rates(t, seed)
    chances = inverse_rate_chances(
        cands.select(F.col("id").alias("customer_id"), "placed_orders_rate"),
        "customer_id",
        "placed_orders_rate",
    )
    rows = pick_by_chance(
        t.spark.range(first_id, first_id + n), ["id"], chances, "customer_id", seed, "customer"
    )
    info = cands.select(
        F.col("id").alias("customer_id"), "delivery_city_id", "delivery_address", "time_inserted"
    )
    j = rows.join(info, "customer_id", "left")
    clock = ts_literal(as_of)
    span = micros_between("time_inserted", clock)
    placed = add_micros("time_inserted", _span_draw(seed, "time_placed", span, "id"))
    return j.select(
        "id",
        "customer_id",
        placed.alias("time_placed"),
        F.lit(None).cast("string").alias("details"),
        "delivery_city_id",
        "delivery_address",
        F.lit(None).cast("int").alias("grade_customer"),
        F.lit(None).cast("int").alias("grade_employee"),
    )


def signup_times(
    spark: SparkSession, n: int, months: int = 10, seed: int = DEFAULT_SEED, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Sign-up times of ``n`` new customers, a uniform share of ``months`` months before ``as_of``.

    A share of months is taken off as calendar months, then a rest of 30-day months as days and time:
    a quarter of ten months is 2 months and 15 days.  Months stop at the last day of a shorter month.
    Returns customer_no (from 1), share and time_inserted."""
    rows = spark.range(1, n + 1).select(F.col("id").alias("customer_no"), keyed_uniform(seed, "signup", "id").alias("share"))
    span = F.col("share") * months
    whole = F.floor(span).cast("int")
    rest = F.round((span - whole) * (30 * MICROS_PER_DAY)).cast("long")
    return rows.withColumn("time_inserted", add_micros(ts_literal(as_of) - F.make_ym_interval(F.lit(0), whole), -rest))


def expand_status_history(
    orders: DataFrame, seed: int = DEFAULT_SEED, as_of: dt.datetime = AS_OF, fix_defects: bool = False
) -> DataFrame:
    """Each order's status events by its age at ``as_of``: placed at time_placed; then, by the
    first case that holds, nothing (under 1 h), a repeated 'order placed' within 4 h (under 5 h),
    confirmed within 4 h and in transit within 2 more days (under 5 days, with chance 0.8), or
    those two and delivered within 3 more days.  ``fix_defects`` writes a confirmation where the
    generator places an order again.  Returns placed_order_id, seq, status_catalog_id, status_time."""
    o = orders.select(F.col("id").alias("placed_order_id"), "time_placed").dropDuplicates(
        ["placed_order_id"]
    )
    return _status_events(o, seed, as_of, fix_defects)


def numbered_status_history(
    orders: DataFrame, seed: int = DEFAULT_SEED, as_of: dt.datetime = AS_OF, fix_defects: bool = False,
    first_id: int = 1,
) -> DataFrame:
    """:func:`expand_status_history` of orders with unique ids, plus ``id``: consecutive from ``first_id`` by
    order and seq.  The orders are sorted, not their events."""
    o = orders.select(F.col("id").alias("placed_order_id"), "time_placed")
    o = o.repartitionByRange("placed_order_id").sortWithinPartitions("placed_order_id")
    return number_in_place(_status_events(o, seed, as_of, fix_defects), "id", first_id)


def _status_events(o: DataFrame, seed: int, as_of: dt.datetime, fix_defects: bool) -> DataFrame:
    clock = ts_literal(as_of)
    age = micros_between("time_placed", clock)
    key = "placed_order_id"
    t_placed2 = add_micros("time_placed", _span_draw(seed, "placed_again", 4 * MICROS_PER_HOUR, key))
    t_conf = add_micros("time_placed", _span_draw(seed, "confirmed", 4 * MICROS_PER_HOUR, key))
    t_transit = add_micros(t_conf, _span_draw(seed, "in_transit", 2 * MICROS_PER_DAY, key))
    t_deliv = add_micros(t_transit, _span_draw(seed, "delivered", 3 * MICROS_PER_DAY, key))
    stays = keyed_uniform(seed, "stays_in_transit", key) < 0.8

    def ev(status: int, ts: Column) -> Column:
        return F.struct(F.lit(status).cast("long").alias("status_catalog_id"), ts.alias("status_time"))

    placed = ev(schema.PLACED, F.col("time_placed"))
    events = (
        F.when(age < MICROS_PER_HOUR, F.array(placed))
        .when(age < 5 * MICROS_PER_HOUR, F.array(placed, ev(schema.CONFIRMED if fix_defects else schema.PLACED, t_placed2)))
        .when(
            (age < 5 * MICROS_PER_DAY) & stays,
            F.array(placed, ev(schema.CONFIRMED, t_conf), ev(schema.IN_TRANSIT, t_transit)),
        )
        .otherwise(
            F.array(
                placed,
                ev(schema.CONFIRMED, t_conf),
                ev(schema.IN_TRANSIT, t_transit),
                ev(schema.DELIVERED, t_deliv),
            )
        )
    )
    x = o.select("placed_order_id", F.posexplode(events).alias("_pos", "_ev"))
    return x.select(
        "placed_order_id",
        (F.col("_pos") + 1).cast("int").alias("seq"),
        "_ev.status_catalog_id",
        "_ev.status_time",
    )


def build_deliveries(
    order_status: DataFrame, employee: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """One delivery per order that reached transit: planned 12 to 36 hours after the earliest
    transit event, actual time the earliest delivered event (NULL if none), a uniform
    employee (NULL when there are none)."""
    ev = order_status.where(
        F.col("status_catalog_id").isin(schema.IN_TRANSIT, schema.DELIVERED)
    ).groupBy("placed_order_id").agg(
        F.min(F.when(F.col("status_catalog_id") == schema.IN_TRANSIT, F.col("status_time"))).alias("_t"),
        F.min(F.when(F.col("status_catalog_id") == schema.DELIVERED, F.col("status_time"))).alias("_d"),
    ).where(F.col("_t").isNotNull())
    planned = add_micros(
        add_micros("_t", F.lit(12 * MICROS_PER_HOUR)),
        _span_draw(seed, "planned", 24 * MICROS_PER_HOUR, "placed_order_id"),
    )
    rows = ev.select(
        F.col("placed_order_id").alias("id"),
        planned.alias("delivery_time_planned"),
        F.col("_d").alias("delivery_time_actual"),
    )
    emps = employee.select(F.col("id").alias("employee_id"))
    rows = pick_uniform(rows, ["id"], emps, [F.asc("employee_id")], seed, "delivery_employee")
    return rows.select(
        F.col("id").alias("placed_order_id"),
        "delivery_time_planned",
        "delivery_time_actual",
        F.lit(None).cast("string").alias("notes"),
        "employee_id",
    )


def allocate_order_units(orders: DataFrame, m: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """A unit total per order so that the mean over all orders is exactly ``m``: orders are
    numbered 1..N by id; with N odd the first gets m; then consecutive pairs get y, uniform in
    1..m, and 2m - y.  The result lies in order of the ids."""
    if m < 1:
        raise ValueError("the mean number of units must be at least 1")
    ids = orders.select(F.col("id").alias("placed_order_id")).distinct()
    numbered = positions(ids, [F.asc("placed_order_id")], name="_n")
    numbered = attach_one_row(numbered, ids.agg(F.count(F.lit(1)).alias("_count")))
    odd = (F.col("_count") % 2) == 1
    rank = F.when(odd, F.col("_n") - 2).otherwise(F.col("_n") - 1)  # 0-based within pairs
    pair = F.floor(rank / 2).cast("long")
    first = (rank % 2) == 0
    y = keyed_int(seed, "units", 1, m, pair)
    units = (
        F.when(odd & (F.col("_n") == 1), F.lit(m))
        .when(first, y)
        .otherwise(F.lit(2 * m) - y)
    )
    return numbered.select("placed_order_id", units.cast("int").alias("units"))


def split_parts(df: DataFrame, key: str, total: str, seed: int, salt: str) -> DataFrame:
    """Split ``total`` of each row into positive whole parts summing to it: while r units are
    left, the next part is round(U * (r - 1) + 1), halves away from zero.  Returns key, part
    (from 1) and units."""
    init = F.struct(
        F.col(total).cast("int").alias("left"), F.array().cast("array<int>").alias("parts")
    )

    def step(acc, i):
        u = keyed_uniform(seed, salt, F.col(key), i)
        q = F.round(u * (acc["left"] - 1) + 1).cast("int")
        return F.when(
            acc["left"] > 0,
            F.struct((acc["left"] - q).alias("left"), F.concat(acc["parts"], F.array(q)).alias("parts")),
        ).otherwise(acc)

    # sequence(1, 0) would count down, so totals below one get a single step that adds nothing.
    steps = F.sequence(F.lit(1), F.greatest(F.col(total).cast("int"), F.lit(1)))
    parts = F.aggregate(steps, init, step)["parts"]
    x = df.select(key, F.posexplode(parts).alias("_pos", "units"))
    return x.select(key, (F.col("_pos") + 1).cast("int").alias("part"), F.col("units").cast("int"))


def split_units_into_parts(order_item: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per order, its summed quantity rounded half up (at least 1), split into random parts."""
    totals = order_item.groupBy("placed_order_id").agg(
        F.greatest(F.round(F.sum("quantity")).cast("int"), F.lit(1)).alias("_total")
    )
    return split_parts(totals, "placed_order_id", "_total", seed, "parts")


def expand_order_lines(
    orders: DataFrame, item: DataFrame, m: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Order lines: each order's unit total (mean ``m``) split into parts, each part a line for
    an item drawn by the cheap-item bias, priced quantity x unit price."""
    return _lines_with_items(_line_units(orders, m, seed), item, seed)


def numbered_order_lines(
    orders: DataFrame, item: DataFrame, m: int = 5, seed: int = DEFAULT_SEED, first_id: int = 1
) -> DataFrame:
    """:func:`expand_order_lines` plus ``id``: consecutive from ``first_id`` by order and line.  Lines are
    numbered where their order stands, before items are drawn, so they are never sorted."""
    return _lines_with_items(number_in_place(_line_units(orders, m, seed), "id", first_id), item, seed)


def _line_units(orders: DataFrame, m: int, seed: int) -> DataFrame:
    """placed_order_id, line and units of every line, lying in order of the first two."""
    units = allocate_order_units(orders, m, seed)
    return split_parts(units, "placed_order_id", "units", seed, "line_units").withColumnRenamed("part", "line")


def _lines_with_items(rows: DataFrame, item: DataFrame, seed: int) -> DataFrame:
    priced = item.where(F.col("price").isNotNull()).select("id", "price")
    chances = price_bias_chances(priced, "id", "price").withColumnRenamed("id", "item_id")
    picked = pick_by_chance(rows, ["placed_order_id", "line"], chances, "item_id", seed, "line_item")
    prices = priced.select(F.col("id").alias("item_id"), F.col("price").alias("_unit_price"))
    j = picked.join(prices, "item_id")
    q = F.col("units").cast("decimal(10,3)")
    return j.select(
        *[c for c in rows.columns if c != "units"],
        "item_id",
        q.alias("quantity"),
        (q * F.col("_unit_price")).cast("decimal(10,2)").alias("price"),
    )


def pack_boxes(
    order_status: DataFrame,
    delivery: DataFrame,
    order_item: DataFrame,
    employee: DataFrame,
    seed: int = DEFAULT_SEED,
    first_number: int = 0,
) -> DataFrame:
    """One box per delivery and distinct order line of every order with an in-transit event:
    code ``BX<n>`` numbered from ``first_number`` by (order, delivery, line), a uniform
    employee, and a content row copying item and quantity, a replacement with chance 0.01."""
    transit = order_status.where(F.col("status_catalog_id") == schema.IN_TRANSIT).select(
        "placed_order_id"
    ).distinct()
    deliveries = delivery.select(F.col("id").alias("delivery_id"), "placed_order_id").join(
        transit, "placed_order_id", "left_semi"
    )
    lines = order_item.select(
        F.col("id").alias("order_item_id"), "placed_order_id", "item_id", "quantity"
    ).dropDuplicates(["order_item_id"])
    pairs = deliveries.join(lines, "placed_order_id")
    numbered = positions(
        pairs,
        [F.asc("placed_order_id"), F.asc("delivery_id"), F.asc("order_item_id")],
        name="_box",
        start=first_number,
    )
    emps = employee.select(F.col("id").alias("employee_id"))
    numbered = pick_uniform(numbered, ["_box"], emps, [F.asc("employee_id")], seed, "box_employee")
    return numbered.select(
        F.concat(F.lit("BX"), F.col("_box").cast("string")).alias("box_code"),
        "delivery_id",
        "order_item_id",
        "employee_id",
        "item_id",
        "quantity",
        (keyed_uniform(seed, "replacement", "delivery_id", "order_item_id") < 0.01).alias(
            "is_replacement"
        ),
    )


def box_tables(packed: DataFrame, first_box_id: int = 1, first_content_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Split packed boxes into the ``box`` and ``item_in_box`` tables with consecutive ids."""
    boxes = positions(packed, [F.asc("delivery_id"), F.asc("order_item_id")], name="id", start=first_box_id)
    box = boxes.select("id", "box_code", "delivery_id", "employee_id")
    contents = boxes.select(
        (F.col("id") - F.lit(first_box_id) + F.lit(first_content_id)).alias("id"),
        F.col("id").alias("box_id"),
        "item_id",
        "quantity",
        "is_replacement",
    )
    return box, contents


def write_boxes(packed: DataFrame, folder: str, first_box_id: int = 1, first_content_id: int = 1) -> None:
    """Write packed boxes as the ``box`` and ``item_in_box`` tables (one content row per box)
    under ``folder``."""
    box, contents = box_tables(packed, first_box_id, first_content_id)
    box.write.parquet(f"{folder.rstrip('/')}/box.parquet")
    contents.write.parquet(f"{folder.rstrip('/')}/item_in_box.parquet")


def _job(fn, **kwargs):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(ShopTables(spark, folder), **kwargs)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"Run :func:`{fn.__name__}` over the tables in ``folder``."
    return job


def _count(t: ShopTables, table: str) -> int:
    return t[table].count()


def build_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """As many new customers as the folder has shoppers."""
    t = ShopTables(spark, folder)
    return build_customers(t, _count(t, "shopper"))


def signup_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """As many sign-up times as the folder has shoppers."""
    return signup_times(spark, _count(ShopTables(spark, folder), "shopper"))


def build_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """As many new items as the folder has items; their unit table is written to a run folder on
    the shared storage."""
    t = ShopTables(spark, folder)
    items, units = build_items(t, _count(t, "item"))
    units.write.parquet(table_path(new_run_folder(f"{checkpoint_dir(spark)}/built-items"), "unit"))
    return items


def build_employees_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_employees(ShopTables(spark, folder), 10)


def build_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """As many new orders as the folder has orders, over its shoppers."""
    t = ShopTables(spark, folder)
    return build_orders(t, _count(t, "placed_order"))


def expand_status_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return expand_status_history(ShopTables(spark, folder)["placed_order"])


def build_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    # Earliest transit and delivered times do not change with copies of a status row.
    return build_deliveries(t.raw("order_status"), t["employee"])


def allocate_order_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return allocate_order_units(ShopTables(spark, folder)["placed_order"], 5)


def split_units_into_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_units_into_parts(ShopTables(spark, folder)["order_item"])


def expand_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return expand_order_lines(t["placed_order"], t["item"], 5)


def pack_boxes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    # Orders in transit are taken once and lines once by id inside pack_boxes.
    packed = pack_boxes(t.raw("order_status"), t["delivery"], t.raw("order_item"), t["employee"])
    write_boxes(packed, new_run_folder(f"{checkpoint_dir(spark)}/packed-boxes"))
    return packed


def assign_uniform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every order gets a uniformly drawn employee (NULL when there are none)."""
    t = ShopTables(spark, folder)
    rows = t["placed_order"].select("id")
    emps = t["employee"].select(F.col("id").alias("employee_id"))
    picked = pick_uniform(rows, ["id"], emps, [F.asc("employee_id")], DEFAULT_SEED, "order_employee")
    return picked.select(F.col("id").alias("placed_order_id"), "employee_id")


def assign_inverse_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """As many new orders as the folder has orders, each given the shopper with the least
    ``U * rate`` (rates uniform in [100, 900) per shopper)."""
    t = ShopTables(spark, folder)
    cands = t["shopper"].select(
        F.col("id").alias("customer_id"),
        (F.lit(100.0) + keyed_uniform(DEFAULT_SEED, "placed_orders_rate", "id") * 800.0).alias("rate"),
    )
    chances = inverse_rate_chances(cands, "customer_id", "rate")
    rows = spark.range(1, _count(t, "placed_order") + 1)
    picked = pick_by_chance(rows, ["id"], chances, "customer_id", DEFAULT_SEED, "customer")
    return picked.select(F.col("id").alias("order_no"), "customer_id")


def assign_scaled_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """As many new customers as the folder has shoppers, each given the city with the greatest
    ``shoppers in the city * U``, resolved to the lowest id of that city's name."""
    t = ShopTables(spark, folder)
    chances = scaled_max_chances(city_weights(t), "id", "population").withColumnRenamed("id", "_city")
    rows = spark.range(1, _count(t, "shopper") + 1)
    picked = pick_by_chance(rows, ["id"], chances, "_city", DEFAULT_SEED, "city")
    resolved = lowest_city_id_by_name(t["city"]).withColumnRenamed("id", "_city")
    return picked.join(resolved, "_city", "left").select(
        F.col("id").alias("customer_no"), F.col("resolved_id").alias("city_id")
    )


def assign_price_biased_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line gets a new item: the least ``U + 0.003 * price`` wins."""
    t = ShopTables(spark, folder)
    priced = t["item"].where(F.col("price").isNotNull()).select("id", "price")
    chances = price_bias_chances(priced, "id", "price").withColumnRenamed("id", "item_id")
    rows = t["order_item"].select("id")
    picked = pick_by_chance(rows, ["id"], chances, "item_id", DEFAULT_SEED, "line_item")
    return picked.select(F.col("id").alias("order_item_id"), "item_id")
