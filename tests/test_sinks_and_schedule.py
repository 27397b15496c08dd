"""Result tables, record files, delimited text and working-day rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinetally.functions.dates import at_time_of_day, next_working_day, utc_date_of_seconds
from cinetally.plans.schedule import daily_intervals
from cinetally.sinks.records import read_records, write_records
from cinetally.sinks.tables import KeyedTable, ResultTable, append_with_ids, upsert
from cinetally.sources import delimited

TABLE = "id BIGINT, k STRING, v BIGINT"


def test_upsert_keeps_ids_and_rejects_repeated_keys(spark, out_dir):
    table = ResultTable(spark, os.path.join(out_dir, "t"), TABLE)
    upsert(table, spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, v BIGINT"), ["k"], "k")
    upsert(table, spark.createDataFrame([("b", 5), ("c", 3), (None, 9)], "k STRING, v BIGINT"), ["k"],
           [F.col("k").asc_nulls_last()])
    got = sorted((r.k or "", r.id, r.v) for r in table.read().collect())
    assert got == [("", 4, 9), ("a", 1, 1), ("b", 2, 5), ("c", 3, 3)]
    again = sorted(tuple(r) for r in table.read().collect())
    upsert(table, spark.createDataFrame([("b", 5), ("c", 3)], "k STRING, v BIGINT"), ["k"], "k")
    assert sorted(tuple(r) for r in table.read().collect()) == again
    with pytest.raises(ValueError):
        upsert(table, spark.createDataFrame([("a", 1), ("a", 2)], "k STRING, v BIGINT"), ["k"], "k")


def test_append_twice_duplicates_rows(spark, out_dir):
    table = ResultTable(spark, os.path.join(out_dir, "t"), TABLE)
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k STRING, v BIGINT")
    append_with_ids(table, rows, "k")
    append_with_ids(table, rows, "k")
    got = table.read().collect()
    assert len(got) == 6 and sorted(r.id for r in got) == [1, 2, 3, 4, 5, 6]


def test_keyed_table_replay_changes_nothing(spark, out_dir):
    table = KeyedTable(spark, os.path.join(out_dir, "k"), "k STRING, t BIGINT, v BIGINT", ["k"], ["t"],
                       compact_every=2)
    b0 = spark.createDataFrame([("a", 1, 10), ("b", 1, 20)], "k STRING, t BIGINT, v BIGINT")
    b1 = spark.createDataFrame([("a", 2, 11), ("a", 0, 99)], "k STRING, t BIGINT, v BIGINT")
    b2 = spark.createDataFrame([("c", 1, 30)], "k STRING, t BIGINT, v BIGINT")
    for batch_id, b in [(0, b0), (1, b1), (1, b1), (2, b2)]:
        table.merge_batch(b, batch_id)
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("a", 2, 11), ("b", 1, 20), ("c", 1, 30)]


def test_json_records_round_trip(spark, out_dir):
    schema = "item_id BIGINT, title STRING, rating_count BIGINT, avg_rating DOUBLE"
    rows = spark.createDataFrame([(1, None, 35, 4.25), (2, "Naïve “quoted” 映画", 40, 3.0)], schema)
    path = os.path.join(out_dir, "json")
    write_records(rows, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"title":null' in text
    assert sorted(read_records(spark, path, schema).collect()) == sorted(rows.collect())


def test_delimited_readers(spark, out_dir):
    users = os.path.join(out_dir, "u.user")
    with open(users, "w") as f:
        f.write("bad|31|F|x|00420\n9001|31|F|engineer|00420\n")
    got = delimited.read_users(spark, users).orderBy("zip_code", "user_id").collect()
    assert [(r.user_id, r.zip_code) for r in got] == [(None, "00420"), (9001, "00420")]
    items = os.path.join(out_dir, "u.item")
    with open(items, "w", encoding="latin-1") as f:
        f.write("77|Caf\xe9 (1990)|01-Jan-1990||http://example.com/77|" + "|".join(["0", "1"] + ["0"] * 17) + "\n")
    assert delimited.read_titles(spark, items).first().title == "Café (1990)"
    assert delimited.read_items(spark, items).first().Action == 1


@pytest.mark.parametrize("day,monday,plus3", [
    ("2024-01-05", "2024-01-08", "2024-01-09"),  # Friday
    ("2024-01-06", "2024-01-08", "2024-01-10"),  # Saturday
    ("2024-01-07", "2024-01-08", "2024-01-08"),  # Sunday
    ("2024-01-08", "2024-01-09", "2024-01-09"),  # Monday
])
def test_next_working_day_rules(spark, day, monday, plus3):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d DATE")
    row = df.select(next_working_day(F.col("d"), "monday"), next_working_day(F.col("d"), "plus3")).first()
    assert (str(row[0]), str(row[1])) == (monday, plus3)


def test_dates_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1704585599,)], "s BIGINT")
        assert str(df.select(utc_date_of_seconds(F.col("s"))).first()[0]) == "2024-01-06"
        ts = df.select(F.timestamp_seconds("s").alias("t")).select(
            F.unix_seconds(at_time_of_day(F.col("t"), 13, 30)).alias("u")).first().u
        assert ts == 1704547800 + 59
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daily_interval_raise_and_drop(spark):
    rows = [(1, dt.datetime(2025, 1, 2, 13, 30)), (2, dt.datetime(2025, 6, 2, 13, 31, 5)),
            (3, dt.datetime(2026, 3, 2, 13, 30))]
    got = {r.run_id: (r.interval_start, r.interval_end) for r in daily_intervals(
        spark.createDataFrame(rows, "run_id BIGINT, first_request TIMESTAMP")).collect()}
    assert set(got) == {1, 2}
    assert got[1][0] == dt.datetime(2025, 3, 1) and got[2][1] - got[2][0] == dt.timedelta(days=1)


def test_failed_attempt_is_left_and_ignored(spark, out_dir):
    path = os.path.join(out_dir, "t")
    table = ResultTable(spark, path, "k STRING, v BIGINT")
    os.makedirs(os.path.join(path, "part=000001"))
    with open(os.path.join(path, "part=000001", "part-0.parquet"), "w") as f:
        f.write("not parquet, left by a failed write")
    assert table.read().count() == 0
    assert table.write_part_once(spark.createDataFrame([("a", 1)], "k STRING, v BIGINT"), 1)
    assert not table.write_part_once(spark.createDataFrame([("a", 1)], "k STRING, v BIGINT"), 1)
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_null_safe_upsert_is_idempotent(spark, out_dir):
    table = ResultTable(spark, os.path.join(out_dir, "t"), TABLE)
    batch = spark.createDataFrame([("a", 1), (None, 2)], "k STRING, v BIGINT")
    order = [F.col("k").asc_nulls_last()]
    upsert(table, batch, ["k"], order, null_matches=True)
    first = sorted((r.k or "", r.id, r.v) for r in table.read().collect())
    upsert(table, spark.createDataFrame([("a", 1), (None, 3)], "k STRING, v BIGINT"), ["k"], order,
           null_matches=True)
    assert sorted((r.k or "", r.id, r.v) for r in table.read().collect()) == [("", 2, 3), ("a", 1, 1)]
    assert first == [("", 2, 2), ("a", 1, 1)]


def test_delimited_round_trip_and_flag_columns(spark, out_dir):
    from cinetally.functions.genres import flag_columns
    from cinetally.sources.tables import GENRES

    items = spark.createDataFrame(
        [(77, "Paper Kite (1990)", "01-Jan-1990", None, "http://films.example.org/77", *([0, 1] + [0] * 17)),
         (78, None, None, None, None, *([1] + [0] * 18))],
        delimited.ITEM_FILE,
    )
    path = os.path.join(out_dir, "items")
    delimited.write_delimited(items, path, "|")
    back = delimited.read_items(spark, path, encoding="UTF-8")
    assert sorted(back.collect()) == sorted(items.collect())
    assert flag_columns(back.columns) == GENRES


def test_score_text_with_a_native_scorer(spark):
    from cinetally.functions.text import md5_unit_interval, placeholder_score, score_text

    df = spark.createDataFrame([("T", "Body"), ("T", None)], "title STRING, article STRING")
    scored = score_text(df, md5_unit_interval).select("sentiment_score", placeholder_score("title", "article"))
    assert all(r[0] == r[1] for r in scored.collect())
