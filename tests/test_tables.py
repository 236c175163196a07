"""Reading tables: copies of rows are removed once, other tables come back as stored."""

from __future__ import annotations

import datetime as dt

from shopflow.sources.tables import ShopTables


def test_copies_are_removed_and_columns_kept(spark):
    t0 = dt.datetime(2026, 1, 1)
    events = spark.createDataFrame(
        [(1, 5, 1, t0, "nota"), (1, 5, 1, t0, "nota"), (2, 5, 2, t0, None)],
        "id long, placed_order_id long, status_catalog_id long, status_time timestamp_ntz, details string",
    )
    lines = spark.createDataFrame([(1, 5, 9), (1, 5, 9), (2, 5, 9)], "id long, placed_order_id long, item_id long")
    cities = spark.createDataFrame([(1, "A"), (1, "A")], "id long, city_name string")
    t = ShopTables.from_frames(spark, {"order_status": events, "order_item": lines, "city": cities})
    assert t["order_status"].count() == 2
    assert t["order_status"].columns == ["id", "placed_order_id", "status_catalog_id", "status_time"]
    assert t.raw("order_status").count() == 3
    assert t.distinct("order_item", "item_id").columns == ["id", "item_id"]
    assert t.distinct("order_item", "item_id").count() == 2
    # Tables promised to hold each id once are not deduplicated.
    assert t["city"].count() == 2
