"""Merged accounts and the copy without personal data."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.plans import accounts, pseudonyms
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_orders_follow_their_accounts(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(accounts.merge_shopper_accounts_job(spark, folder), accounts.MERGED_ACCOUNTS_SQL, folder)


def test_merging_again_changes_nothing(spark, sf001):
    t = ShopTables(spark, sf001)
    once = accounts.merge_shopper_accounts(t)
    assert once["shopper_redirect"].count() == t["shopper"].count() - once["shopper"].count() > 0
    assert once["shopper"].exceptAll(t["shopper"]).count() == 0
    twice = accounts.merge_shopper_accounts(ShopTables.from_frames(spark, once))
    assert twice["shopper_redirect"].count() == 0
    for table in ("shopper", "placed_order"):
        assert twice[table].exceptAll(once[table]).count() == 0 == once[table].exceptAll(twice[table]).count()


@pytest.mark.parametrize("secret", [b"k", b"made up for the test" * 9], ids=["short", "long"])
def test_tokens_are_standard_codes(spark, secret):
    messages = ["", "ana@example.com", "ñandú " * 50]
    df = spark.createDataFrame([(m,) for m in [*messages, None]], "m string")
    got = [r[0] for r in df.select(pseudonyms.hmac_sha256(secret, F.col("m"))).collect()]
    assert got == [hmac.new(secret, m.encode(), hashlib.sha256).hexdigest() for m in messages] + [None]


def test_copy_keeps_rows_and_drops_people(spark, odd_dir):
    t = ShopTables(spark, odd_dir)
    copy = pseudonyms.pseudonymised(t, b"made up for the test")
    assert set(copy) == set(schema.TABLES)
    for table, df in copy.items():
        assert df.count() == t.raw(table).count()
        assert not set(df.columns) & set(pseudonyms.PERSONAL.get(table, []))
    assert copy["shopper"].columns == [
        "id", "email_token", "phone_token", "time_inserted", "time_confirmed", "city_id", "delivery_city_id"
    ]
    both = copy["shopper"].join(t["shopper"].selectExpr("id", "lower(trim(contact_email)) e", "regexp_replace(contact_phone, '[^0-9]', '') p"), "id")
    sizes = both.agg(*[F.countDistinct(c) for c in ("email_token", "e", "phone_token")], F.countDistinct(F.expr("nullif(p, '')"))).first()
    assert sizes[0] == sizes[1] and sizes[2] == sizes[3]
