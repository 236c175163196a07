"""A copy of the whole shop for outside analysts, without personal data.

Names, addresses, secrets and free texts are left out.  E-mails and phones give way to keyed
authentication codes (HMAC-SHA256), so equal ones can still be found and joined, but nobody without
the secret can compute the token of an e-mail they know.  The codes are column expressions; the
secret never reaches a table.
"""

from __future__ import annotations

import secrets
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.functions.text import digits_only, normalise_email
from shopflow.plans.dataset import keep_dataset
from shopflow.session import checkpoint_dir
from shopflow.sources.tables import ShopTables

#: Columns that tell something about a person, by table.
PERSONAL = {
    "shopper": [
        "first_name", "last_name", "user_name", "password", "confirmation_code", "address", "delivery_address",
        "contact_email", "contact_phone",
    ],
    "placed_order": ["details", "delivery_address"],
    "order_status": ["details"],
    "delivery": ["notes"],
    "employee": ["employee_code", "first_name", "last_name"],
}
_BLOCK = 64


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """The HMAC-SHA256 of a text column in UTF-8, as lower-case hex; NULL for NULL."""
    key = (sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def pseudonymised(t: ShopTables, secret: bytes) -> dict[str, DataFrame]:
    """All business tables with all their rows, without the columns in ``PERSONAL``.

    ``shopper`` gains email_token and phone_token after its id.  E-mails that differ only in case or
    surrounding white space share a token, and so do phones with the same digits; NULL e-mails, and
    phones without a digit, have none."""
    if not secret:
        raise ValueError("tokens need a secret")
    tables = {name: t.raw(name).drop(*PERSONAL.get(name, [])) for name in schema.TABLES}
    digits = digits_only(F.col("contact_phone"))
    tables["shopper"] = t.raw("shopper").select(
        "id",
        hmac_sha256(secret, normalise_email(F.col("contact_email"))).alias("email_token"),
        hmac_sha256(secret, F.when(digits != "", digits)).alias("phone_token"),
        *[c for c in tables["shopper"].columns if c != "id"],
    )
    return tables


def pseudonymise_shop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a copy of the shop under the checkpoint folder, with a secret drawn for this run and then
    forgotten; returns the copy's shoppers."""
    tables = pseudonymised(ShopTables(spark, folder), secrets.token_bytes(32))
    return keep_dataset(spark, tables, f"{checkpoint_dir(spark)}/pseudonymised-shop")["shopper"]
