"""Merging shopper accounts that were registered again under the same e-mail.

The merge keeps a redirect from every removed account to the one that stays.  Tables that refer to
shoppers follow the redirect, now and when rows with an old id arrive later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.functions.text import normalise_email
from shopflow.plans.dataset import keep_dataset
from shopflow.session import checkpoint_dir
from shopflow.sources.tables import ShopTables


def account_redirects(shopper: DataFrame) -> DataFrame:
    """removed_id and account_id for every account whose e-mail, without surrounding white space and
    in lower case, belongs to an account with a lower id.  Blank e-mails match nothing."""
    accounts = shopper.select("id", normalise_email(F.col("contact_email")).alias("email")).where("email != ''")
    stays = accounts.groupBy("email").agg(F.min("id").alias("account_id"), F.max("id").alias("last_id"))
    # Only e-mails with more than one account are joined back.
    return accounts.join(stays.where("account_id < last_id"), "email").where("id > account_id").select(
        F.col("id").alias("removed_id"), "account_id"
    )


def redirected(df: DataFrame, column: str, redirects: DataFrame) -> DataFrame:
    """``df`` with the shopper ids in ``column`` replaced by those of the accounts that stay."""
    return (
        df.join(redirects.withColumnRenamed("removed_id", column), column, "left")
        .withColumn(column, F.coalesce("account_id", column))
        .select(*df.columns)
    )


def merge_shopper_accounts(t: ShopTables) -> dict[str, DataFrame]:
    """The tables that a merge changes: ``shopper`` without the removed accounts, every table that
    refers to shoppers with their new ids, and the redirects as ``shopper_redirect``.  The accounts
    that stay keep their values; merging the result again changes nothing."""
    redirects = account_redirects(t["shopper"]).checkpoint()
    kept = t["shopper"].join(redirects.select(F.col("removed_id").alias("id")), "id", "left_anti").select(*t["shopper"].columns)
    tables = {"shopper": kept, "shopper_redirect": redirects}
    for child, column, parent in schema.REFERENCES:
        if parent == "shopper":
            tables[child] = redirected(tables.get(child, t.raw(child)), column, redirects)
    return tables


def merge_shopper_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the accounts of ``folder`` and keep the changed tables under the checkpoint folder; every
    order with its customer before and after."""
    root = checkpoint_dir(spark)
    t = ShopTables(spark, folder)
    merged = keep_dataset(spark, merge_shopper_accounts(t), f"{root}/merged-accounts")
    before = t["placed_order"].select(F.col("id").alias("placed_order_id"), F.col("customer_id").alias("previous_customer_id"))
    after = merged["placed_order"].select(F.col("id").alias("placed_order_id"), "customer_id")
    return after.join(before, "placed_order_id").select("placed_order_id", "customer_id", "previous_customer_id")


# The same answer stated in SQL (DuckDB dialect) over the business tables registered as views.

MERGED_ACCOUNTS_SQL = r"""
WITH a AS (SELECT id, lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) AS email FROM shopper),
s AS (SELECT id, MIN(id) OVER (PARTITION BY email) AS account_id FROM a WHERE email <> '')
SELECT p.id AS placed_order_id, COALESCE(s.account_id, p.customer_id) AS customer_id,
       p.customer_id AS previous_customer_id
FROM placed_order p LEFT JOIN s ON s.id = p.customer_id
"""
