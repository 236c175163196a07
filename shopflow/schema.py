"""Declared schema of the shop's business tables.

Each table lists its columns in stored order with the Spark type, whether the column is
required (NOT NULL), and for bounded text the declared length in characters.  Keys are
``bigint``; money is ``decimal(10,2)``; quantities are ``decimal(10,3)``; timestamps carry no
zone.  ``REFERENCES`` lists every foreign key as (child table, column, parent table).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None


def _c(name, dtype, required=False, max_length=None):
    return Column(name, dtype, required, max_length)


LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
MONEY = T.DecimalType(10, 2)
QUANTITY = T.DecimalType(10, 3)
TS = T.TimestampNTZType()
BOOL = T.BooleanType()

# Tables in parent-before-child order, so that creating or loading them in this order never
# meets a reference to a table that does not exist yet.
TABLES: dict[str, list[Column]] = {
    "status_catalog": [
        _c("id", LONG, True),
        _c("status_name", TEXT, True, 128),
    ],
    "unit": [
        _c("id", LONG, True),
        _c("unit_name", TEXT, True, 64),
        _c("unit_short", TEXT, False, 8),
    ],
    "item": [
        _c("id", LONG, True),
        _c("item_name", TEXT, True, 255),
        _c("price", MONEY, True),
        _c("item_photo", TEXT),
        _c("description", TEXT),
        _c("unit_id", LONG, True),
    ],
    "city": [
        _c("id", LONG, True),
        _c("city_name", TEXT, True, 128),
        _c("postal_code", TEXT, True, 16),
    ],
    "shopper": [
        _c("id", LONG, True),
        _c("first_name", TEXT, True, 64),
        _c("last_name", TEXT, True, 64),
        _c("user_name", TEXT, True, 64),
        _c("password", TEXT, True, 64),
        _c("time_inserted", TS, True),
        _c("confirmation_code", TEXT, True, 128),
        _c("time_confirmed", TS),
        _c("contact_email", TEXT, True, 128),
        _c("contact_phone", TEXT, False, 128),
        _c("city_id", LONG),
        _c("address", TEXT, False, 255),
        _c("delivery_city_id", LONG),
        _c("delivery_address", TEXT, False, 255),
    ],
    "employee": [
        _c("id", LONG, True),
        _c("employee_code", TEXT, True, 32),
        _c("first_name", TEXT, True, 64),
        _c("last_name", TEXT, True, 64),
    ],
    "placed_order": [
        _c("id", LONG, True),
        _c("customer_id", LONG, True),
        _c("time_placed", TS, True),
        _c("details", TEXT),
        _c("delivery_city_id", LONG, True),
        _c("delivery_address", TEXT, True, 255),
        _c("grade_customer", INT),
        _c("grade_employee", INT),
    ],
    "order_item": [
        _c("id", LONG, True),
        _c("placed_order_id", LONG, True),
        _c("item_id", LONG, True),
        _c("quantity", QUANTITY, True),
        _c("price", MONEY, True),
    ],
    "order_status": [
        _c("id", LONG, True),
        _c("placed_order_id", LONG, True),
        _c("status_catalog_id", LONG, True),
        _c("status_time", TS, True),
        _c("details", TEXT),
    ],
    "delivery": [
        _c("id", LONG, True),
        _c("delivery_time_planned", TS, True),
        _c("delivery_time_actual", TS),
        _c("notes", TEXT),
        _c("placed_order_id", LONG, True),
        _c("employee_id", LONG),
    ],
    "box": [
        _c("id", LONG, True),
        _c("box_code", TEXT, True, 32),
        _c("delivery_id", LONG, True),
        _c("employee_id", LONG, True),
    ],
    "item_in_box": [
        _c("id", LONG, True),
        _c("box_id", LONG, True),
        _c("item_id", LONG, True),
        _c("quantity", QUANTITY, True),
        _c("is_replacement", BOOL, True),
    ],
}

# Notes about orders.  No seed or generator fills this table, so it is not part of a shop's tables.
NOTES: list[Column] = [
    _c("id", LONG, True),
    _c("placed_order_id", LONG, True),
    _c("employee_id", LONG),
    _c("customer_id", LONG),
    _c("note_time", TS, True),
    _c("note_text", TEXT, True),
]

# Foreign keys: (child table, child column, parent table); the parent column is always ``id``.
REFERENCES: list[tuple[str, str, str]] = [
    ("item", "unit_id", "unit"),
    ("shopper", "city_id", "city"),
    ("shopper", "delivery_city_id", "city"),
    ("placed_order", "delivery_city_id", "city"),
    ("placed_order", "customer_id", "shopper"),
    ("order_item", "placed_order_id", "placed_order"),
    ("order_status", "placed_order_id", "placed_order"),
    ("delivery", "placed_order_id", "placed_order"),
    ("order_item", "item_id", "item"),
    ("item_in_box", "item_id", "item"),
    ("order_status", "status_catalog_id", "status_catalog"),
    ("delivery", "employee_id", "employee"),
    ("box", "employee_id", "employee"),
    ("box", "delivery_id", "delivery"),
    ("item_in_box", "box_id", "box"),
]

# The four order statuses, in id order.
STATUS_NAMES = ["order placed", "order confirmed", "in transit", "delivered"]
PLACED, CONFIRMED, IN_TRANSIT, DELIVERED = 1, 2, 3, 4
CONFIRMED_NAME = "order confirmed"

# Tables whose rows may arrive more than once with the same id (identical copies).
TABLES_WITH_COPIES = ("order_item", "order_status")


def struct_type(table: str) -> T.StructType:
    """The declared Spark schema of ``table``."""
    return T.StructType(
        [T.StructField(c.name, c.dtype, not c.required) for c in TABLES[table]]
    )


def required_columns(table: str) -> list[str]:
    return [c.name for c in TABLES[table] if c.required]


def bounded_text_columns(table: str) -> list[tuple[str, int]]:
    return [(c.name, c.max_length) for c in TABLES[table] if c.max_length]


def decimal_columns(table: str) -> list[tuple[str, T.DecimalType]]:
    return [(c.name, c.dtype) for c in TABLES[table] if isinstance(c.dtype, T.DecimalType)]
