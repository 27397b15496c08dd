"""Rating reports: cohort statistics, best-rated films, genre preferences and similar films.

All reports read *current* ratings (one per member and film). Joins against the
member and film tables let adaptive execution pick broadcast or shuffle joins at
run time from measured sizes; only sides whose size is bounded by a parameter
(a top-k, the 19 genres) are broadcast by hint.
"""

from __future__ import annotations

import datetime

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.config import table_path
from cinetally.functions.genres import genre_list
from cinetally.operators.ranking import top_k, top_n_per_group, top_with_ties
from cinetally.operators.lineage import materialize, small_side
from cinetally.plans.loads import clean_members, current_ratings_from
from cinetally.sinks.tables import ResultTable, append_with_ids, upsert
from cinetally.sources.tables import GENRES, read_table

# Half-open age bands: (upper bound exclusive, label); anything else, NULL included,
# is '45 and older'.
AGE_BANDS = [(20, "Under 20"), (25, "20-24"), (35, "25-34"), (45, "35-44")]
OLDEST_BAND = "45 and older"


def age_band(age: Column) -> Column:
    """The cohort age band of an age; a NULL age falls in the oldest band."""
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(age < upper, label) if expr is None else expr.when(age < upper, label)
    return expr.otherwise(OLDEST_BAND)


def members_with_band(members: DataFrame) -> DataFrame:
    return members.withColumn("age_group", age_band(F.col("age")))


def genre_bridge(films: DataFrame) -> DataFrame:
    """One row per film and genre flag equal to 1; a film without one gets genre ''."""
    return films.select("item_id", F.explode_outer(genre_list()).alias("genre")).select(
        "item_id", F.coalesce(F.col("genre"), F.lit("")).alias("genre")
    )


def item_stats(current: DataFrame) -> DataFrame:
    """Per film: number of current ratings and their mean."""
    return current.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    )


def best_rated_order() -> list[Column]:
    return [F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("item_id").asc()]


# ---------------------------------------------------------------- members
def occupation_mean_age(members: DataFrame) -> DataFrame:
    """Unrounded mean of non-NULL ages per occupation; NULL occupation is a group."""
    return members.groupBy("occupation").agg(F.avg(F.col("age").cast("double")).alias("mean_age"))


def occupation_mean_age_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               members: DataFrame | None = None) -> DataFrame:
    """Mean member age per occupation, upserted on occupation with stable ids.

    The NULL occupation is matched like any other key, so running the job twice
    leaves the same table. ``members`` may carry already cleaned members.
    """
    members = members if members is not None else clean_members(read_table(spark, data_dir, "members"))
    report = materialize(occupation_mean_age(members))
    table = ResultTable(spark, table_path(spark, "occupation_mean_age", out_dir),
                        "id BIGINT, occupation STRING, mean_age DOUBLE")
    upsert(table, report, ["occupation"], [F.col("occupation").asc_nulls_last()], null_matches=True)
    return report.orderBy(F.col("occupation").asc_nulls_first())


def member_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean member with the cohort age band."""
    members = clean_members(read_table(spark, data_dir, "members"))
    return members.select("user_id", "age", age_band(F.col("age")).alias("age_group"))


def occupation_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean occupations with their member counts."""
    members = clean_members(read_table(spark, data_dir, "members"))
    return members.filter(F.col("occupation").isNotNull()).groupBy("occupation").agg(
        F.count(F.lit(1)).alias("members")
    )


# ---------------------------------------------------------------- films
def film_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_bridge(read_table(spark, data_dir, "films"))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 genre labels with their 0-based flag position and number of films flagged 1."""
    films = read_table(spark, data_dir, "films")
    sums = films.agg(*[F.count(F.when(F.col(g) == 1, 1)).alias(g) for g in GENRES])
    ids = F.create_map(*[x for i, g in enumerate(GENRES) for x in (F.lit(g), F.lit(i))])
    return sums.unpivot([], GENRES, "genre", "films_with_genre").select(
        "genre", ids[F.col("genre")].alias("genre_id"), F.col("films_with_genre").cast("long")
    )


# ---------------------------------------------------------------- ratings
def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of current ratings for every rated film."""
    return item_stats(current_ratings_from(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, distinct films and ratings among the current ratings."""
    cur = current_ratings_from(spark, data_dir)
    return cur.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count(F.lit(1)).alias("ratings"),
    )


def top_rated(current: DataFrame, films: DataFrame, min_count: int = 35, k: int = 20) -> DataFrame:
    """Best ``k`` films with at least ``min_count`` ratings; titles joined after the cut."""
    best = top_k(item_stats(current).filter(F.col("rating_count") >= min_count), best_rated_order(), k)
    return F.broadcast(best).join(films.select("item_id", "title"), "item_id").select(
        "item_id", "title", "rating_count", "avg_rating"
    )


def top_rated_items_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           min_count: int = 35, k: int = 20, current: DataFrame | None = None) -> DataFrame:
    """The ``k`` best-rated films with titles, upserted on item_id into the result table.

    ``current`` may carry already computed current ratings.
    """
    current = current if current is not None else current_ratings_from(spark, data_dir)
    report = materialize(top_rated(current, read_table(spark, data_dir, "films"), min_count, k))
    table = ResultTable(spark, table_path(spark, "top_20_highest_rated_movies", out_dir),
                        "id BIGINT, item_id BIGINT, title STRING, rating_count BIGINT, avg_rating DOUBLE")
    upsert(table, report, ["item_id"], "item_id")
    return report.orderBy(*best_rated_order())


def cohort_item_counts(current: DataFrame, members: DataFrame) -> DataFrame:
    """Ratings per (occupation, age band, film), counted before genres multiply the rows."""
    banded = members_with_band(members).select("user_id", "occupation", "age_group")
    return current.select("user_id", "item_id").join(banded, "user_id").groupBy(
        "occupation", "age_group", "item_id"
    ).agg(F.count(F.lit(1)).alias("n"))


def cohort_genre_count_rows(current: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings per (occupation, age band, genre); a rating counts once per genre of its film."""
    per_item = cohort_item_counts(current, members)
    return per_item.join(genre_bridge(films), "item_id").groupBy("occupation", "age_group", "genre").agg(
        F.sum("n").alias("rating_count")
    )


def cohort_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_genre_count_rows(
        current_ratings_from(spark, data_dir),
        clean_members(read_table(spark, data_dir, "members")),
        read_table(spark, data_dir, "films"),
    )


def top_genres(current: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """The most often rated genre of each (occupation, age band), ties kept."""
    counts = cohort_genre_count_rows(current, members, films)
    return top_with_ties(counts, ["occupation", "age_group"], [F.col("rating_count").desc()]).select(
        "occupation", "age_group", "genre", "rating_count"
    )


TOP_GENRES_TABLE = "id BIGINT, occupation STRING, age_group STRING, genre STRING, rating_count BIGINT"


def top_genres_by_cohort_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                current: DataFrame | None = None, members: DataFrame | None = None) -> DataFrame:
    """Top genre per occupation and age band, appended to the result table.

    ``current`` and ``members`` may carry already computed inputs.
    """
    report = materialize(cohort_genre_report_rows(spark, data_dir, current, members))
    table = ResultTable(spark, table_path(spark, "top_genres_by_occupation_age_group", out_dir), TOP_GENRES_TABLE)
    append_with_ids(table, report, ["occupation", "age_group", "genre"])
    return report


def cohort_genre_report_rows(spark: SparkSession, data_dir: str, current: DataFrame | None = None,
                             members: DataFrame | None = None) -> DataFrame:
    return top_genres(
        current if current is not None else current_ratings_from(spark, data_dir),
        members if members is not None else clean_members(read_table(spark, data_dir, "members")),
        read_table(spark, data_dir, "films"),
    )


def top_rated_by_genre(spark: SparkSession, data_dir: str, min_count: int = 35, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` best-rated films (of the film file) with at least ``min_count`` ratings."""
    films = read_table(spark, data_dir, "films")
    stats = item_stats(current_ratings_from(spark, data_dir)).filter(F.col("rating_count") >= min_count)
    rated = stats.join(films.select("item_id", "title"), "item_id").join(genre_bridge(films), "item_id")
    ranked = top_n_per_group(rated, ["genre"], best_rated_order(), k, rank_col="rank")
    return ranked.select("genre", F.col("rank").cast("int"), "item_id", "title", "rating_count", "avg_rating")


def top_rated_by_cohort(spark: SparkSession, data_dir: str, min_count: int = 20, k: int = 5) -> DataFrame:
    """Per occupation and age band, the ``k`` best-rated films its members rated ``min_count`` times."""
    members = members_with_band(clean_members(read_table(spark, data_dir, "members")))
    cur = current_ratings_from(spark, data_dir)
    stats = cur.join(members.select("user_id", "occupation", "age_group"), "user_id").groupBy(
        "occupation", "age_group", "item_id"
    ).agg(F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    ranked = top_n_per_group(stats.filter(F.col("rating_count") >= min_count), ["occupation", "age_group"],
                             best_rated_order(), k, rank_col="rank")
    return ranked.select("occupation", "age_group", F.col("rank").cast("int"), "item_id", "rating_count",
                         "avg_rating")


def rating_stats_by_gender_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, active members, ratings and mean rating per gender and age band."""
    members = members_with_band(clean_members(read_table(spark, data_dir, "members")))
    per_user = current_ratings_from(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("s")
    )
    joined = members.select("user_id", "gender", "age_group").join(per_user, "user_id", "left")
    return joined.groupBy("gender", "age_group").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("n").alias("active_members"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating member: count, mean, first and last rating time and active UTC days."""
    from cinetally.functions.dates import utc_date_of_seconds

    cur = current_ratings_from(spark, data_dir)
    return cur.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.timestamp_seconds(F.min("unix_time")).alias("first_at"),
        F.timestamp_seconds(F.max("unix_time")).alias("last_at"),
        F.count_distinct(utc_date_of_seconds(F.col("unix_time"))).alias("active_days"),
    )


def item_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and UTC day: ratings, their mean and the film's running total."""
    from pyspark.sql import Window

    from cinetally.functions.dates import utc_date_of_seconds

    cur = current_ratings_from(spark, data_dir)
    daily = cur.groupBy("item_id", utc_date_of_seconds(F.col("unix_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    )
    running = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_ratings", F.sum("ratings").over(running))


# ---------------------------------------------------------------- similarity
def co_rating_stats(current: DataFrame, anchors: list[int], rating_range: float = 4.0) -> DataFrame:
    """Co-rating statistics of every film rated by raters of the given anchor films.

    The anchor filter is a literal predicate, so it is pushed below the
    current-rating aggregate into the scan. For each anchor a and other film j:
    co_raters, co_occurrence = co_raters / n_a, mean_abs_diff and
    similarity = 1 - mean_abs_diff / rating_range.
    """
    a = current.filter(F.col("item_id").isin(*anchors)).select(
        F.col("item_id").alias("anchor_id"), "user_id", F.col("rating").alias("anchor_rating")
    )
    n = a.groupBy("anchor_id").agg(F.count(F.lit(1)).alias("n_anchor"))
    pairs = a.join(current.select("user_id", "item_id", "rating"), "user_id").filter(
        F.col("item_id") != F.col("anchor_id")
    )
    stats = pairs.groupBy("anchor_id", "item_id").agg(
        F.count(F.lit(1)).alias("co_raters"),
        F.avg(F.abs(F.col("anchor_rating").cast("double") - F.col("rating").cast("double"))).alias("mean_abs_diff"),
    )
    return stats.join(n, "anchor_id").select(
        "anchor_id",
        "item_id",
        "co_raters",
        (F.col("co_raters") / F.col("n_anchor")).alias("co_occurrence"),
        "mean_abs_diff",
        (F.lit(1.0) - F.col("mean_abs_diff") / F.lit(float(rating_range))).alias("similarity"),
    )


def anchor_co_ratings(spark: SparkSession, data_dir: str, anchor: int = 12, rating_range: float = 4.0) -> DataFrame:
    """Co-rating statistics of every film co-rated with the anchor, before thresholds."""
    stats = co_rating_stats(current_ratings_from(spark, data_dir), [anchor], rating_range)
    return stats.select("item_id", "co_raters", "co_occurrence", "mean_abs_diff", "similarity")


def similar_items(current: DataFrame, anchor: int, min_similarity: float = 0.95,
                  min_co_occurrence: float = 0.5, k: int = 10, rating_range: float = 4.0) -> DataFrame:
    stats = co_rating_stats(current, [anchor], rating_range).filter(
        (F.col("similarity") >= min_similarity) & (F.col("co_occurrence") >= min_co_occurrence)
    )
    order = [F.col("similarity").desc(), F.col("co_occurrence").desc(), F.col("item_id").asc()]
    return top_k(stats, order, k).select("item_id", "similarity", "co_occurrence")


def similar_items_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, anchor: int = 12,
                         min_similarity: float = 0.95, min_co_occurrence: float = 0.5, k: int = 10,
                         rating_range: float = 4.0, current: DataFrame | None = None) -> DataFrame:
    """Up to ``k`` films rated alike by the anchor's raters, appended to the result table.

    ``current`` may carry already computed current ratings.
    """
    current = current if current is not None else current_ratings_from(spark, data_dir)
    report = materialize(similar_items(current, anchor,
                                       min_similarity, min_co_occurrence, k, rating_range))
    table = ResultTable(spark, table_path(spark, f"similar_movies_to_movie_id_{anchor}", out_dir),
                        "id BIGINT, item_id BIGINT, similarity DOUBLE, co_occurrence DOUBLE")
    append_with_ids(table, report, "item_id")
    return report


# ---------------------------------------------------------------- daily run
def rating_reports_daily_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             run_date=None) -> DataFrame:
    """The four rating reports in order, each writing its result table.

    The current ratings and clean members are computed once and written, and
    every report reads them, so the feed is aggregated once per run. Returns one
    row per report with the rows it produced. With ``run_date`` (a
    ``datetime.date``), a Saturday or Sunday runs nothing and returns no rows, as
    the daily run happens on working days only.
    """
    if run_date is not None and run_date.weekday() >= 5:
        return spark.createDataFrame([], "report STRING, rows BIGINT")
    current = materialize(current_ratings_from(spark, data_dir), "current")
    members = materialize(clean_members(read_table(spark, data_dir, "members")), "members")
    results = [
        ("occupation_mean_age", occupation_mean_age_report(spark, data_dir, out_dir, members=members)),
        ("top_20_highest_rated_movies", top_rated_items_report(spark, data_dir, out_dir, current=current)),
        ("top_genres_by_occupation_age_group",
         top_genres_by_cohort_report(spark, data_dir, out_dir, current=current, members=members)),
        ("similar_movies_to_movie_id_12", similar_items_report(spark, data_dir, out_dir, current=current)),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
               for name, df in results]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


# Each report of the daily run and its result table, in the order they run.
DAILY_REPORTS = {
    "occupation_mean_age_report": "occupation_mean_age",
    "top_rated_items_report": "top_20_highest_rated_movies",
    "top_genres_by_cohort_report": "top_genres_by_occupation_age_group",
    "similar_items_report": "similar_movies_to_movie_id_12",
}


def rating_report_runs(spark: SparkSession, data_dir: str, run_dates: list[datetime.date],
                       out_dir: str | None = None) -> DataFrame:
    """Run the daily reports for each date; return what each report wrote and its table's size after that run."""
    done = []
    for run_date in run_dates:
        written = {r["report"]: r["rows"] for r in rating_reports_daily_run(spark, data_dir, out_dir, run_date).collect()}
        for position, (report, name) in enumerate(DAILY_REPORTS.items(), 1):
            if name in written:
                stored = ResultTable(spark, table_path(spark, name, out_dir), "id BIGINT").read().count()
                done.append((run_date, position, report, name, written[name], stored))
    return spark.createDataFrame(done, "run_date DATE, position INT, report STRING, result_table STRING, "
                                       "report_rows BIGINT, table_rows BIGINT")


STARS = [1, 2, 3, 4, 5]


def item_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated film: how many current ratings gave each of one to five stars, and the total.

    The star columns count whole stars; the total counts every rating, also those between them.
    """
    stars = [F.count_if(F.col("rating") == s).alias(f"stars_{s}") for s in STARS]
    return current_ratings_from(spark, data_dir).groupBy("item_id").agg(*stars, F.count(F.lit(1)).alias("ratings"))


def genre_rating_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and UTC month: current ratings of its films and their mean, for trend charts.

    Ratings are first counted and summed per film and month, then spread over the
    film's genres (a film without a flag counts under ''), so the genre expansion
    multiplies aggregates, not rating rows. ``month`` is the first day of the month.
    """
    from cinetally.functions.dates import utc_date_of_seconds

    cur = current_ratings_from(spark, data_dir)
    per_film = cur.groupBy("item_id", F.trunc(utc_date_of_seconds(F.col("unix_time")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_s")
    )
    per_genre = per_film.join(genre_bridge(read_table(spark, data_dir, "films")), "item_id").groupBy(
        "genre", "month"
    ).agg(F.sum("_n").alias("ratings"), F.sum("_s").alias("_s"))
    return per_genre.select("genre", "month", "ratings", (F.col("_s") / F.col("ratings")).alias("avg_rating"))


def _all_anchor_candidates(current: DataFrame, item_n: DataFrame, min_co_occurrence: float) -> DataFrame:
    """Every (anchor_id, item_id) pair that can reach ``min_co_occurrence``, and no pair per member.

    Prefix filter (as in set-similarity joins): with a fixed global order of
    members, a film j that shares at least t_a = ceil(min_co_occurrence * n_a)
    raters with anchor a must share one among the first n_a - t_a + 1 raters of a
    in that order. Members are ordered by ascending activity, so a member with a
    large share of all ratings comes last and enters few prefixes. Positions within
    each anchor come from a range-partitioned global sort, so a film rated by a
    large share of members is still spread over many tasks.
    """
    from cinetally.operators.ordered import with_ordinal

    activity = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("_activity"))
    keyed = current.select("item_id", "user_id").join(activity, "user_id")
    numbered = with_ordinal(keyed, ["item_id", "_activity", "user_id"], "_ord")
    first = numbered.groupBy("item_id").agg(F.min("_ord").alias("_first"))
    # Required co-raters; a tiny slack keeps floating error from shortening the prefix.
    need = F.greatest(F.lit(1), F.ceil(F.lit(float(min_co_occurrence)) * F.col("n_anchor") - F.lit(1e-9)))
    bounds = item_n.select("item_id", "n_anchor", need.alias("_need"))
    prefix = (
        numbered.join(first, "item_id").join(bounds, "item_id")
        .filter(F.col("_ord") - F.col("_first") + 1 <= F.col("n_anchor") - F.col("_need") + 1)
        .select(F.col("item_id").alias("anchor_id"), "user_id", "_need")
    )
    cands = (
        prefix.join(current.select("user_id", "item_id"), "user_id")
        .filter(F.col("item_id") != F.col("anchor_id"))
        .select("anchor_id", "item_id", "_need")
        .distinct()
    )
    # Length filter: j needs at least t_a raters of its own.
    other_n = item_n.select("item_id", F.col("n_anchor").alias("_n_item"))
    return cands.join(other_n, "item_id").filter(F.col("_n_item") >= F.col("_need")).select("anchor_id", "item_id")


# Pairs of films that one task sums; nearly all may differ.
PAIRS_PER_TASK = 4_000_000


def _co_rated_by_most(rated: DataFrame, most: int, parts: int) -> DataFrame:
    """``anchor_id, item_id, n_anchor, co_raters, abs_diff`` of each two films, from members with at most ``most`` ratings.

    The film with fewer ratings ``n`` is the anchor. Each rating goes to its film's task together with the member's ratings of
    more popular films, as arrays, and pairs are made and summed there. So no pair is shuffled, and as a popular film has
    few above it, no task gets most of the pairs.
    """
    films = F.sort_array(F.collect_list(F.struct("n", "item_id", "rating"))).alias("films")
    lists = rated.groupBy("user_id").agg(films).filter(F.size("films") <= most)
    each = lists.select("films", F.col("films.item_id").alias("ids"), F.col("films.rating").alias("stars")).select(
        F.posexplode("films").alias("pos", "film"), "ids", "stars")
    above = lambda name: F.slice(F.col(name), F.col("pos") + 2, F.size(name)).alias(name)
    sent = each.filter(F.col("pos") + 1 < F.size("ids")).select(
        F.col("film.item_id").alias("anchor_id"), F.col("film.n").alias("n_anchor"), F.col("film.rating").alias("anchor_rating"),
        above("ids"), above("stars")).repartition(parts, "anchor_id")
    pairs = sent.select("anchor_id", "n_anchor", "anchor_rating", F.inline(F.arrays_zip("ids", "stars")).alias("item_id", "rating"))
    return pairs.groupBy("anchor_id", "item_id").agg(F.max("n_anchor").alias("n_anchor"), *_co_rating_sums())


def _co_rating_sums() -> list[Column]:
    off = F.abs(F.col("anchor_rating").cast("double") - F.col("rating").cast("double"))
    return [F.count("*").alias("co_raters"), F.sum(off).alias("abs_diff")]


def all_anchor_similar_items(current: DataFrame, min_similarity: float = 0.95, min_co_occurrence: float = 0.5,
                             k: int = 10, rating_range: float = 4.0) -> DataFrame:
    """The similar-items report with every film as anchor, exact.

    Members with at most H current ratings contribute the pairs of their own films, H being the
    square root of the number N of ratings. The fewer than N / H members with more are not paired with
    themselves: only if there are any, the prefix filter above finds the pairs of films that can reach
    ``min_co_occurrence``, and these members are looked up for each.
    """
    current = materialize(current.select("user_id", "item_id", "rating"), "similar-ratings")
    item_n = materialize(current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_anchor")), "similar-films")
    most = math.isqrt(current.count()) + 1
    rated = current.join(small_side(item_n.withColumnRenamed("n_anchor", "n"), item_n.count()), "item_id")
    activity = current.groupBy("user_id").agg(F.count("*").alias("_deg"))
    busy = F.col("_deg") > most
    known = activity.agg(F.count_if(busy).alias("busy"), F.sum(F.when(~busy, F.col("_deg") * (F.col("_deg") - 1) / 2)).alias("pairs")).first()
    parts = max(current.sparkSession.sparkContext.defaultParallelism, int((known.pairs or 0) // PAIRS_PER_TASK) + 1)
    stats = _co_rated_by_most(rated, most, parts)
    if known.busy:
        many = rated.join(activity.filter(busy), "user_id")
        found = materialize(_all_anchor_candidates(current, item_n, min_co_occurrence), "similar-candidates")
        sizes = lambda name: item_n.select(F.col("item_id").alias(name), F.struct("n_anchor", "item_id").alias(f"_{name}"))
        ends = found.join(sizes("anchor_id"), "anchor_id").join(sizes("item_id"), "item_id").select(
            F.least("_anchor_id", "_item_id").alias("low"), F.greatest("_anchor_id", "_item_id").alias("high"))
        cands = ends.select(F.col("low.item_id").alias("anchor_id"), F.col("high.item_id").alias("item_id"), F.col("low.n_anchor")).distinct()
        anchors = many.select("user_id", F.col("item_id").alias("anchor_id"), F.col("rating").alias("anchor_rating"))
        looked_up = cands.join(anchors, "anchor_id").join(many.select("user_id", "item_id", "rating"), ["user_id", "item_id"]).groupBy(
            "anchor_id", "item_id").agg(F.max("n_anchor").alias("n_anchor"), *_co_rating_sums())
        stats = stats.join(cands, ["anchor_id", "item_id"], "left_semi").unionByName(looked_up).groupBy("anchor_id", "item_id").agg(
            F.max("n_anchor").alias("n_anchor"), F.sum("co_raters").alias("co_raters"), F.sum("abs_diff").alias("abs_diff"))
    alike = F.lit(1.0) - (F.col("abs_diff") / F.col("co_raters")) / F.lit(float(rating_range))
    share = F.col("co_raters") / F.col("n_anchor")
    # The film with more ratings has the smaller share, so pairs that fail here fail both ways.
    near = stats.withColumn("similarity", alike).filter((F.col("similarity") >= min_similarity) & (share >= min_co_occurrence))
    ways = F.array(F.struct("anchor_id", "item_id"), F.struct(F.col("item_id").alias("anchor_id"), F.col("anchor_id").alias("item_id")))
    both = near.select("similarity", "co_raters", F.inline(ways))
    scored = both.join(item_n.withColumnRenamed("item_id", "anchor_id"), "anchor_id").select(
        F.col("anchor_id").cast("long").alias("anchor_id"), F.col("item_id").cast("long").alias("item_id"),
        "similarity", share.alias("co_occurrence")).filter(F.col("co_occurrence") >= min_co_occurrence)
    order = [F.col("similarity").desc(), F.col("co_occurrence").desc(), F.col("item_id").asc()]
    return top_n_per_group(scored, ["anchor_id"], order, k)


def similar_items_all_anchors(spark: SparkSession, data_dir: str, min_similarity: float = 0.95,
                              min_co_occurrence: float = 0.5, k: int = 10, rating_range: float = 4.0) -> DataFrame:
    """Up to ``k`` alike, co-rated films for every film with current ratings."""
    return all_anchor_similar_items(current_ratings_from(spark, data_dir), min_similarity,
                                    min_co_occurrence, k, rating_range)
