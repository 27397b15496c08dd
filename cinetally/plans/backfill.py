"""The daily top-rated report for past run days, as the ratings stood at each day's run.

A rating counts from the first run that sees it until the first run that sees the
member's next rating of the film. So each film's count and sum change only on some
days, and the feed is read once however many days are recreated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.functions.dates import is_working_day, utc_date_of_timestamp
from cinetally.operators.ranking import latest_per_key, top_n_per_group
from cinetally.plans.loads import valid_ratings
from cinetally.plans.rating_reports import best_rated_order
from cinetally.sources.tables import read_table

# Reports run at 14:30 UTC and see ratings made up to that second.
RUN_SECOND = 14 * 3600 + 30 * 60
DAY = 86_400


def run_calendar(run_days: DataFrame) -> DataFrame:
    """``day, run_day, run_no``: for each day number since 1970, the first run on or after it.

    The calendar begins with the first run day and has one row per day, so it is small
    enough for one task and for a broadcast.
    """
    order = Window.orderBy("run_day")
    numbered = run_days.select("run_day", F.unix_date("run_day").alias("_day"), F.row_number().over(order).alias("run_no"),
                               (F.unix_date(F.lag("run_day").over(order)) + 1).alias("_from"))
    return numbered.select(F.explode(F.sequence(F.coalesce("_from", "_day"), "_day")).alias("day"), "run_day", "run_no")


def top_rated_by_run(valid: DataFrame, films: DataFrame, run_days: DataFrame, min_count: int = 35,
                     k: int = 20) -> DataFrame:
    """The ``k`` best-rated films of every run day, with their ``place`` before unknown films are left out."""
    calendar = run_calendar(run_days)
    first, runs = calendar.agg(F.min("day"), F.max("run_no")).first()
    if first is None:
        first, runs = 0, 0
    seen_on = F.greatest(F.floor((F.col("unix_time") + (DAY - 1 - RUN_SECOND)) / DAY), F.lit(first)).cast("int")
    seen = valid.withColumn("day", seen_on).join(F.broadcast(calendar.select("day", "run_no")), "day")
    newest = latest_per_key(seen.select("user_id", "item_id", "run_no", "unix_time", "seq", "rating"),
                            ["user_id", "item_id", "run_no"], ["unix_time", "seq"])
    replaced = F.lead("run_no").over(Window.partitionBy("user_id", "item_id").orderBy("run_no"))
    score = F.col("rating").cast("double")
    changes = newest.withColumn("_until", replaced).select("item_id", F.inline(F.array(
        F.struct(F.col("run_no").alias("run_no"), F.lit(1).alias("n"), score.alias("s")),
        F.struct(F.col("_until").alias("run_no"), F.lit(-1).alias("n"), (-score).alias("s")),
    ))).filter("run_no IS NOT NULL").groupBy("item_id", "run_no").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    of_film = Window.partitionBy("item_id").orderBy("run_no")
    standing = changes.select(
        "item_id", "run_no", F.sum("n").over(of_film).alias("rating_count"), F.sum("s").over(of_film).alias("_sum"),
        F.coalesce(F.lead("run_no").over(of_film) - 1, F.lit(runs)).alias("_last"),
    ).filter(F.col("rating_count") >= min_count)
    daily = standing.select("item_id", "rating_count", (F.col("_sum") / F.col("rating_count")).alias("avg_rating"),
                            F.explode(F.sequence("run_no", "_last")).alias("run_no"))
    best = top_n_per_group(daily, ["run_no"], best_rated_order(), k, rank_col="place")
    dated = best.join(F.broadcast(calendar.select("run_no", "run_day").distinct()), "run_no")
    return dated.join(films.select("item_id", "title"), "item_id").select(
        "run_day", F.col("place").cast("int").alias("place"), "item_id", "title", "rating_count", "avg_rating")


def top_rated_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-rated films for each working day on which articles were searched."""
    days = read_table(spark, data_dir, "search_responses").select(
        utc_date_of_timestamp(F.col("requested_at")).alias("run_day")).distinct().filter(is_working_day(F.col("run_day")))
    return top_rated_by_run(valid_ratings(read_table(spark, data_dir, "ratings")), read_table(spark, data_dir, "films"),
                            days)
