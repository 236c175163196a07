"""Constraint checks against their reference SQL, and planted violations."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from shopflow.operators import constraints as cs
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    (cs.check_not_null, cs.CHECK_NOT_NULL_SQL),
    (cs.check_primary_key, cs.CHECK_PRIMARY_KEY_SQL),
    (cs.check_foreign_key, cs.CHECK_FOREIGN_KEY_SQL),
    (cs.check_type_bounds, cs.CHECK_TYPE_BOUNDS_SQL),
    (cs.validate_dataset, cs.VALIDATE_DATASET_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(ShopTables(spark, folder)), sql, folder)


def _planted(spark):
    units = spark.createDataFrame(
        [(1, "kg", "kg"), (2, "mililitros", "mililitro"), (2, "mililitros", "mililitro"), (None, "x", None)],
        "id long, unit_name string, unit_short string",
    )
    items = spark.createDataFrame(
        [
            (1, "Banano", Decimal("1.50"), None, None, 1),
            (2, "Queso", Decimal("100000000.00"), None, None, 99),
            (3, None, Decimal("2.00"), None, None, None),
        ],
        "id long, item_name string, price decimal(12,2), item_photo string, description string, unit_id long",
    )
    return ShopTables.from_frames(spark, {"unit": units, "item": items})


def test_planted_violations_are_found(spark):
    t = _planted(spark)
    got = {tuple(r) for r in cs.validate_dataset(t, ["unit", "item"]).collect()}
    assert ("item", "not_null", "item_name", 3, None) in got
    assert ("item", "not_null", "unit_id", 3, None) in got
    assert ("unit", "primary_key", "id", 2, "copies=2 identical=true") in got
    assert ("unit", "primary_key", "id", None, "null") in got
    assert ("item", "foreign_key", "unit_id", 2, "99") in got
    assert ("unit", "type_bounds", "unit_short", 2, "length=9 limit=8") in got
    assert ("item", "type_bounds", "price", 2, "value=100000000.00") in got
    # A NULL optional reference is valid.
    assert not any(r[2] == "unit_id" and r[1] == "foreign_key" and r[3] == 3 for r in got)


def test_write_if_valid_writes_nothing_on_findings(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    findings = cs.write_if_valid(_planted(spark), out, ["unit", "item"])
    assert findings.count() > 0
    assert not os.path.exists(out)


def test_write_if_valid_writes_clean_tables(spark, scratch_dir):
    units = spark.createDataFrame([(1, "kg", "kg")], "id long, unit_name string, unit_short string")
    t = ShopTables.from_frames(spark, {"unit": units})
    out = os.path.join(scratch_dir, "out")
    assert cs.write_if_valid(t, out, ["unit"]).count() == 0
    assert spark.read.parquet(os.path.join(out, "unit.parquet")).count() == 1
