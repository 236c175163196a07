"""The order mart and how it is joined."""

import pytest

from shopflow.plans import order_mart as om
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_mart_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(om.build_order_mart_job(spark, folder), om.ORDER_MART_SQL, folder)


def test_stored_facts_are_joined_without_a_shuffle(spark, sf0001, scratch_dir):
    facts = {name: om.bucketed(df, name, scratch_dir, 4) for name, df in om.order_facts(ShopTables(spark, sf0001)).items()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        mart = om.order_mart(facts)
        plan = mart._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
        assert mart.count() == facts["orders"].count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
