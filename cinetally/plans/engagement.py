"""How members take part over time: retention, the crowd's influence, and activity after each article run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.functions.dates import MICROS_PER_DAY, utc_date_of_seconds
from cinetally.operators.ordered import with_sums_before
from cinetally.operators.ranking import latest_per_key
from cinetally.operators.standing import sums_before
from cinetally.plans.articles import run_first_request
from cinetally.plans.loads import current_ratings_from, valid_ratings
from cinetally.sources.tables import read_table


# ---------------------------------------------------------------- retention
def retention_cohorts(valid: DataFrame) -> DataFrame:
    """``cohort_month, months_since, cohort_members, active_members`` of valid ratings.

    Ratings are reduced to one row per member and month before anything else is done.
    """
    day = utc_date_of_seconds(F.col("unix_time"))
    months = valid.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    began = F.min("month").over(Window.partitionBy("user_id"))
    active = months.select(began.alias("began"), (F.col("month") - began).alias("months_since")).groupBy(
        "began", "months_since").agg(F.count("*").alias("active_members"))
    members = F.max(F.when(F.col("months_since") == 0, F.col("active_members"))).over(Window.partitionBy("began"))
    first_day = F.make_date(F.floor(F.col("began") / 12).cast("int"), F.pmod("began", F.lit(12)) + 1, F.lit(1))
    return active.select(first_day.alias("cohort_month"), "months_since", members.alias("cohort_members"), "active_members")


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """By the month of their first rating: how many members rate films in the months after it."""
    return retention_cohorts(valid_ratings(read_table(spark, data_dir, "ratings")))


# ---------------------------------------------------------------- standing before each rating
def score_changes(valid: DataFrame) -> DataFrame:
    """``user_id, item_id, unix_time, rating, current, n, stars``: what each rating changes in the number and sum of standing scores.

    A member's first rating of a film adds a score, a later one replaces it. Of ratings in the
    same second the last delivered counts. The latest is the current one.
    """
    scores = latest_per_key(valid.select("user_id", "item_id", "unix_time", "seq", "rating"), ["user_id", "item_id", "unix_time"], ["seq"])
    own = Window.partitionBy("user_id", "item_id").orderBy("unix_time")
    before = F.lag("rating").over(own).cast("double")
    return scores.select("user_id", "item_id", "unix_time", "rating", F.lead("unix_time").over(own).isNull().alias("current"),
                         F.when(before.isNull(), 1).otherwise(0).alias("n"),
                         (F.col("rating").cast("double") - F.coalesce(before, F.lit(0.0))).alias("stars"))


def prior_standing(valid: DataFrame) -> DataFrame:
    """Each current rating with the number and mean of its film's and its member's scores just before it.

    Every current rating is a change itself, so the changes are put in order once per film and once per member.
    """
    out = score_changes(valid)
    for key, name in (("user_id", "member"), ("item_id", "film")):
        out = with_sums_before(out, [key], "unix_time", {f"{name}_ratings": "n", f"{name}_stars": "stars"})
    mean = lambda name: F.when(F.col(f"{name}_ratings") > 0, F.col(f"{name}_stars") / F.col(f"{name}_ratings")).alias(f"{name}_avg")
    return out.filter("current").select("user_id", "item_id", "rating", "film_ratings", mean("film"), "member_ratings", mean("member"))


def rating_prior_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current rating: how its film and its member stood before, to see whether members follow the crowd."""
    return prior_standing(valid_ratings(read_table(spark, data_dir, "ratings")))


# ---------------------------------------------------------------- activity in intervals
def first_in_interval(events: DataFrame, key: str, at: str, length: int) -> DataFrame:
    """``events`` with ``_since``: intervals of ``length`` that start after it see no earlier event of the same key.

    Only events less than ``length`` apart matter to each other, so each key is cut into bins of
    that length, and every event is also looked at from the next bin.
    """
    bins = F.explode(F.array(F.lit(0), F.lit(1)))
    seen = events.select(key, at).distinct().withColumn("_next", bins).withColumn(
        "_bin", F.floor(F.col(at) / length) + F.col("_next"))
    before = F.lag(at).over(Window.partitionBy(key, "_bin").orderBy(at))
    return seen.withColumn("_since", F.greatest(before, F.col(at) - length)).filter("_next = 0").select(key, at, "_since")


def interval_activity(starts: DataFrame, ratings: DataFrame, pages: DataFrame, length: int = MICROS_PER_DAY) -> DataFrame:
    """``run_id, interval_start, ratings, raters, fetches, failed_fetches`` in the ``length`` microseconds from each start.

    An event at time t lies in all intervals that start after t - length and not after t. It is
    counted as a change at both ends of that span, so intervals may overlap in any number
    without an event being copied for each. A rater counts by the first event in the interval.
    """
    made = ratings.select("user_id", F.try_multiply(F.col("unix_time"), F.lit(1_000_000)).alias("at")).dropna()
    counts = ["ratings", "raters", "fetches", "failed_fetches"]
    zero = F.lit(0)
    bad = (F.col("http_status") != 200) | F.col("html").isNull()
    spans = made.select((F.col("at") - length).alias("lo"), F.col("at").alias("hi"), F.lit(1), zero, zero, zero).union(
        first_in_interval(made, "user_id", "at", length).select("_since", "at", zero, F.lit(1), zero, zero)).union(
        pages.select((F.unix_micros("fetched_at") - length), F.unix_micros("fetched_at"), zero, zero, F.lit(1), bad.cast("int")))
    spans = spans.toDF("lo", "hi", *counts)
    ends = F.explode(F.array(F.struct(F.col("lo").alias("at"), F.lit(1).alias("sign")),
                             F.struct(F.col("hi").alias("at"), F.lit(-1).alias("sign")))).alias("end")
    changes = spans.select(ends, *counts).select("end.at", *[(F.col(c) * F.col("end.sign")).alias(c) for c in counts])
    asked = starts.select("run_id", "interval_start", F.unix_micros("interval_start").alias("at"))
    return sums_before(asked, changes, [], "at", counts).select(
        "run_id", "interval_start", *[F.col(c).cast("long").alias(c) for c in counts])


def run_interval_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What members rated and which pages were fetched in the 24 hours from the start of each article run."""
    starts = run_first_request(read_table(spark, data_dir, "search_responses")).withColumnRenamed("first_request", "interval_start")
    return interval_activity(starts, current_ratings_from(spark, data_dir), read_table(spark, data_dir, "web_pages"))
