"""Column profiles and the notes table."""

import pytest
from pyspark.sql import functions as F

from shopflow import schema
from shopflow.operators import notes, profile
from shopflow.sources.tables import ShopTables
from tests.oracle import assert_matches_sql, duck_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_profile_is_close_to_exact_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r for r in profile.profile_tables(ShopTables(spark, folder)).collect()}
    assert len(got) == sum(map(len, schema.TABLES.values()))
    for table, columns in schema.TABLES.items():
        parts = [f"COUNT(*) - COUNT({c.name}), COUNT(DISTINCT {c.name}), CAST(MIN({c.name}) AS VARCHAR), CAST(MAX({c.name}) AS VARCHAR)" for c in columns]
        _, [row] = duck_rows(f"SELECT COUNT(*), {', '.join(parts)} FROM {table}", folder)
        for i, c in enumerate(columns):
            r, (nulls, distinct, least, greatest) = got[table, c.name], row[1 + 4 * i : 5 + 4 * i]
            assert (r.row_count, r.nulls) == (row[0], nulls)
            assert abs(r.distinct_values - distinct) <= max(2, 0.05 * distinct), (table, c.name)
            if c.dtype != schema.TS:  # fractions of seconds are written differently
                assert (r.least, r.greatest) == (least, greatest)


def test_profiles_of_parts_add_up(spark):
    parts = [profile.column_sketches(spark.range(a, b).withColumn("odd name.", F.lit(None).cast("string"))) for a, b in ((0, 900), (500, 1200))]
    whole = {r.column_name: r for r in profile.merged_counts(parts[0].unionByName(parts[1]), "column_name").collect()}
    assert (whole["id"].row_count, whole["id"].distinct_values) == (1600, 1200)
    assert whole["odd name."].nulls == 1600


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_notes_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(notes.fill_order_notes_job(spark, folder), notes.ORDER_NOTES_SQL, folder)


def test_a_note_without_a_required_value_stops_the_run(spark, scratch_dir):
    row = spark.sql("SELECT 1L AS id, 2L AS placed_order_id, 3L AS employee_id, 4L AS customer_id, CAST(NULL AS TIMESTAMP_NTZ) AS note_time, 'x' AS note_text")
    with pytest.raises(Exception, match="note_time"):
        notes.write_notes(row, scratch_dir)
