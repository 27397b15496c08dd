"""Delimited text files give back what was written to them."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinetally.sources.delimited import read_titles, read_users, write_delimited


def test_text_survives_a_round_trip(spark, out_dir):
    # Odd texts made up for the test.
    texts = ['a|b', 'say "hi"', '"', '""x', 'back\\slash', '\\', '\\"', 'two\nlines', 'cr\r\nlf', '  both ends\t', ' ', "é", "#x"]
    df = spark.createDataFrame(list(enumerate(texts)), "item_id BIGINT, title STRING")
    write_delimited(df, f"{out_dir}/titles", "|")
    got = {r.item_id: r.title for r in read_titles(spark, f"{out_dir}/titles", "UTF-8").collect()}
    assert got == dict(enumerate(texts))


def test_empty_and_unreadable_fields_are_null(spark, out_dir):
    df = spark.createDataFrame([("1", "x", "", None, "9")], "a STRING, b STRING, c STRING, d STRING, e STRING")
    write_delimited(df, f"{out_dir}/users", "|")
    assert tuple(read_users(spark, f"{out_dir}/users").first()) == (1, None, None, None, "9")


def test_members_of_one_file_are_grouped_by_several_tasks(spark, out_dir):
    members = spark.range(1000).selectExpr("id AS user_id", "30 AS age", "'F' AS gender", "'artist' AS occupation", "'1' AS zip_code")
    write_delimited(members.coalesce(1), f"{out_dir}/users", "|")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")  # so few lines would be put together again
    try:
        sizes = read_users(spark, f"{out_dir}/users").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(merged, before)
    assert sum(s["count"] for s in sizes) == 1000
    assert len(sizes) > 1 and max(s["count"] for s in sizes) < 500
