"""Edge cases of the rating loads and reports on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinetally.plans.loads import clean_members_with_quarantine, current_ratings_of, film_catalog, validate_ratings
from cinetally.plans.rating_reports import (
    all_anchor_similar_items,
    age_band,
    co_rating_stats,
    genre_bridge,
    occupation_mean_age,
    similar_items,
    top_genres,
    top_rated,
)
from cinetally.sources.tables import FILMS, GENRES, MEMBERS, RATINGS


def film_row(item_id, title="t", flags=()):
    values = {g: 0 for g in GENRES}
    values.update(dict(flags))
    return (item_id, title, "01-Jan-1990", None, None, *[values[g] for g in GENRES])


def ratings_df(spark, rows):
    """rows: (user, item, rating[, time]) with seq in list order."""
    out = []
    for i, r in enumerate(rows, 1):
        u, it, rt = r[:3]
        t = r[3] if len(r) > 3 else 1_700_000_000 + i
        out.append((i, u, it, None if rt is None else float(rt), t))
    return spark.createDataFrame(out, RATINGS)


def test_member_normalisation_and_quarantine(spark):
    rows = [
        (1, 31, " m ", " Engineer ", "00420"),
        (1, 31, "M", "engineer", "00420"),       # repeats line 1 once normalised
        (2, 0, "x", "   ", "A1B2C"),              # bad age and gender, blank occupation
        (3, 40, "F", "doctor", "11111"),
        (3, 41, "F", "doctor", "11111"),          # conflicting lines for user 3
        (None, 20, "M", "clerk", "22222"),        # no user id
    ]
    clean, quarantine = clean_members_with_quarantine(spark.createDataFrame(rows, MEMBERS))
    got = {r.user_id: tuple(r)[1:] for r in clean.collect()}
    assert got == {1: (31, "M", "engineer", "00420"), 2: (None, None, None, "A1B2C")}
    reasons = sorted((r.user_id or 0, r.reason) for r in quarantine.collect())
    assert reasons == [(0, "user_id is NULL"), (3, "conflicting lines for user_id"),
                       (3, "conflicting lines for user_id")]
    again, _ = clean_members_with_quarantine(clean)
    assert sorted(again.collect()) == sorted(clean.collect())


def test_mean_age_ignores_null_ages(spark):
    members = spark.createDataFrame([(1, 20, "M", "x", "1"), (2, 31, "F", "x", "2"), (3, None, "M", "x", "3")],
                                    MEMBERS)
    assert occupation_mean_age(members).collect()[0].mean_age == 25.5


def test_feed_validation_and_milliseconds(spark):
    feed = spark.createDataFrame([
        (1, 1, 1, 4.0, 1_700_000_000), (2, 1, 2, 6.0, 1), (3, 1, 3, None, 1), (4, None, 3, 3.0, 1),
        (5, 1, 4, 3.0, None), (6, 1, 5, 5.0, 1_700_000_000_123), (7, 1, 6, 0.0, 1), (8, 1, 7, 1.0, 99_999_999_999),
    ], RATINGS)
    valid, quarantine = validate_ratings(feed)
    assert {r.seq: r.unix_time for r in valid.collect()} == {1: 1_700_000_000, 6: 1_700_000_000, 8: 99_999_999_999}
    assert quarantine.count() == 5


def test_current_rating_prefers_time_then_seq(spark):
    feed = ratings_df(spark, [(1, 1, 3, 100), (1, 1, 4, 200), (1, 1, 5, 200), (1, 1, 2, 150), (2, 1, 1, 10)])
    cur = {(r.user_id, r.item_id): (r.rating, r.seq) for r in current_ratings_of(feed).collect()}
    assert cur == {(1, 1): (5.0, 3), (2, 1): (1.0, 5)}
    again = current_ratings_of(current_ratings_of(feed).select("seq", "user_id", "item_id", "rating", "unix_time"))
    assert sorted(again.collect()) == sorted(current_ratings_of(feed).collect())


@pytest.mark.parametrize("age,band", [(19, "Under 20"), (20, "20-24"), (24, "20-24"), (25, "25-34"), (34, "25-34"),
                                      (35, "35-44"), (44, "35-44"), (45, "45 and older"), (None, "45 and older")])
def test_age_bands(spark, age, band):
    df = spark.createDataFrame([(age,)], "age INT")
    assert df.select(age_band(F.col("age"))).first()[0] == band


def test_genre_bridge_flags(spark):
    films = spark.createDataFrame([
        film_row(1, flags={"Action": 1, "Comedy": 1}), film_row(2), film_row(3, flags={"Drama": 2}),
        film_row(4, flags={"War": None, "Sci_Fi": 1}),
    ], FILMS)
    got = sorted((r.item_id, r.genre) for r in genre_bridge(films).collect())
    assert got == [(1, "Action"), (1, "Comedy"), (2, ""), (3, ""), (4, "Sci_Fi")]
    cat = {r.item_id: (r.genres, r.bad_flags) for r in film_catalog(films).collect()}
    assert cat[3] == ([], 1) and cat[4] == (["Sci_Fi"], 1) and cat[1] == (["Action", "Comedy"], 0)


def test_top_rated_threshold_order_and_missing_title(spark):
    rows = [(u, 10, 4) for u in range(34)] + [(u, 11, 4) for u in range(35)]
    rows += [(u, 12, 3) for u in range(40)] + [(u, 13, 3) for u in range(50)] + [(u, 14, 5) for u in range(36)]
    cur = current_ratings_of(ratings_df(spark, rows))
    films = spark.createDataFrame([film_row(i, f"f{i}") for i in (10, 11, 12, 13)], FILMS)
    got = [(r.item_id, r.rating_count) for r in top_rated(cur, films).orderBy(
        F.col("avg_rating").desc(), F.col("rating_count").desc()).collect()]
    assert got == [(11, 35), (13, 50), (12, 40)]


def test_top_genre_counts_each_genre_of_a_film(spark):
    members = spark.createDataFrame([(1, 30, "M", "x", "1")], MEMBERS)
    films = spark.createDataFrame([film_row(5, flags={"Action": 1, "Drama": 1})], FILMS)
    cur = current_ratings_of(ratings_df(spark, [(1, 5, 4)]))
    got = sorted((r.genre, r.rating_count) for r in top_genres(cur, members, films).collect())
    assert got == [("Action", 1), ("Drama", 1)]


def test_similarity_thresholds(spark):
    rows = [(u, 12, 5) for u in (1, 2, 3, 4)] + [(1, 20, 5), (2, 20, 5), (1, 21, 5)] + [(u, 22, 4) for u in (1, 2, 3, 4)]
    got = {r.item_id: (r.similarity, r.co_occurrence) for r in similar_items(current_ratings_of(
        ratings_df(spark, rows)), 12).collect()}
    assert got == {20: (1.0, 0.5)}
    rows = [(u, 12, 4) for u in range(5)] + [(u, 30, 4) for u in range(4)] + [(4, 30, 5)]
    stats = {r.item_id: r for r in co_rating_stats(current_ratings_of(ratings_df(spark, rows)), [12]).collect()}
    assert stats[30].similarity == pytest.approx(0.95) and stats[30].similarity >= 0.95
    assert similar_items(current_ratings_of(ratings_df(spark, [(1, 13, 5)])), 12).count() == 0


def _brute_force_similar(rows, min_sim=0.95, min_co=0.5, k=10):
    by_item = {}
    for u, i, r in rows:
        by_item.setdefault(i, {})[u] = r
    out = set()
    for a, ra in by_item.items():
        scored = []
        for j, rj in by_item.items():
            common = [u for u in ra if u in rj]
            if j == a or not common:
                continue
            sim = 1.0 - sum(abs(ra[u] - rj[u]) for u in common) / len(common) / 4.0
            co = len(common) / len(ra)
            if sim >= min_sim and co >= min_co:
                scored.append((-sim, -co, j))
        out |= {(a, j) for _, _, j in sorted(scored)[:k]}
    return out


def test_all_anchor_similar_items_match_brute_force(spark):
    import random

    rng = random.Random(7)
    # Member 0 rates every film, as one very active member would; the rest rate a few.
    rows = [(0, i, rng.choice([4, 5])) for i in range(40)]
    for u in range(1, 60):
        for i in rng.sample(range(40), rng.randint(1, 6)):
            rows.append((u, i, rng.choice([4, 5, 5, 5])))
    rows += [(99, 77, 3)]  # a film with one rater, who rates nothing else
    cur = current_ratings_of(ratings_df(spark, rows))
    got = all_anchor_similar_items(cur).collect()
    assert {(r.anchor_id, r.item_id) for r in got} == _brute_force_similar(rows)
    assert all(0.5 <= r.co_occurrence <= 1 and r.similarity >= 0.95 for r in got)
    anchor = {(r.item_id, r.similarity, r.co_occurrence) for r in similar_items(cur, 12).collect()}
    assert anchor == {(r.item_id, r.similarity, r.co_occurrence) for r in got if r.anchor_id == 12}


def test_daily_run_skips_weekends(spark, sf0001, out_dir):
    import datetime as dt

    from cinetally.plans.rating_reports import rating_reports_daily_run

    assert rating_reports_daily_run(spark, sf0001, out_dir, run_date=dt.date(2024, 1, 6)).count() == 0
    rows = {r.report: r.rows for r in rating_reports_daily_run(spark, sf0001, out_dir,
                                                                run_date=dt.date(2024, 1, 8)).collect()}
    assert set(rows) == {"occupation_mean_age", "top_20_highest_rated_movies", "top_genres_by_occupation_age_group",
                         "similar_movies_to_movie_id_12"}


def test_occupation_report_rerun_leaves_same_table(spark, sf0001, out_dir):
    from cinetally.config import table_path
    from cinetally.plans.rating_reports import occupation_mean_age_report
    from cinetally.sinks.tables import ResultTable

    occupation_mean_age_report(spark, sf0001, out_dir)
    table = ResultTable(spark, table_path(spark, "occupation_mean_age", out_dir),
                        "id BIGINT, occupation STRING, mean_age DOUBLE")
    once = sorted((r.id, r.occupation or "", r.mean_age) for r in table.read().collect())
    occupation_mean_age_report(spark, sf0001, out_dir)
    assert sorted((r.id, r.occupation or "", r.mean_age) for r in table.read().collect()) == once
