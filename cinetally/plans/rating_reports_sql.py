"""Reference SQL (DuckDB dialect) for the rating reports, used by the tests as an independent check."""

from cinetally.plans.loads_sql import CLEAN_MEMBERS_CTE, CURRENT_RATINGS_CTE, GENRE_BRIDGE_CTE, age_group_sql
from cinetally.sources.tables import GENRES

_ITEM_STATS = """item_stats AS (
  SELECT item_id, count(*) AS rating_count, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM current_ratings GROUP BY item_id)"""

OCCUPATION_MEAN_AGE_SQL = f"""WITH {CLEAN_MEMBERS_CTE}
SELECT occupation, avg(CAST(age AS DOUBLE)) AS mean_age FROM clean_members GROUP BY occupation"""

MEMBER_AGE_BANDS_SQL = f"""WITH {CLEAN_MEMBERS_CTE}
SELECT user_id, age, {age_group_sql()} AS age_group FROM clean_members"""

OCCUPATION_VOCABULARY_SQL = f"""WITH {CLEAN_MEMBERS_CTE}
SELECT occupation, count(*) AS members FROM clean_members WHERE occupation IS NOT NULL GROUP BY occupation"""

FILM_GENRE_BRIDGE_SQL = f"WITH {GENRE_BRIDGE_CTE} SELECT item_id, genre FROM genre_bridge"

GENRE_VOCABULARY_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{g}' AS genre, CAST({i} AS INTEGER) AS genre_id, "
    f"CAST(count(*) FILTER (WHERE \"{g}\" = 1) AS BIGINT) AS films_with_genre FROM films"
    for i, g in enumerate(GENRES)
) + ") t"

ITEM_RATING_STATS_SQL = f"WITH {CURRENT_RATINGS_CTE}, {_ITEM_STATS} SELECT item_id, rating_count, avg_rating FROM item_stats"

DATASET_SUMMARY_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS ratings FROM current_ratings"""

TOP_RATED_ITEMS_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {_ITEM_STATS},
best AS (SELECT * FROM item_stats WHERE rating_count >= 35
         ORDER BY avg_rating DESC, rating_count DESC, item_id ASC LIMIT 20)
SELECT b.item_id, f.title, b.rating_count, b.avg_rating FROM best b JOIN films f ON f.item_id = b.item_id"""

_COHORT_COUNTS = f"""{CURRENT_RATINGS_CTE}, {CLEAN_MEMBERS_CTE}, {GENRE_BRIDGE_CTE},
cohort_counts AS (
  SELECT m.occupation, {age_group_sql('m.age')} AS age_group, g.genre,
         count(*) AS rating_count
  FROM current_ratings r JOIN clean_members m ON m.user_id = r.user_id
       JOIN genre_bridge g ON g.item_id = r.item_id
  GROUP BY 1, 2, 3)"""

COHORT_GENRE_COUNTS_SQL = f"WITH {_COHORT_COUNTS} SELECT occupation, age_group, genre, rating_count FROM cohort_counts"

TOP_GENRES_BY_COHORT_SQL = f"""WITH {_COHORT_COUNTS}
SELECT occupation, age_group, genre, rating_count FROM (
  SELECT *, rank() OVER (PARTITION BY occupation, age_group ORDER BY rating_count DESC) AS rk FROM cohort_counts) t
WHERE rk = 1"""

_ANCHOR_STATS = f"""{CURRENT_RATINGS_CTE},
anchor AS (SELECT user_id, rating AS anchor_rating FROM current_ratings WHERE item_id = 12),
anchor_n AS (SELECT count(*) AS n FROM anchor),
co AS (
  SELECT r.item_id, count(*) AS co_raters,
         avg(abs(CAST(a.anchor_rating AS DOUBLE) - CAST(r.rating AS DOUBLE))) AS mean_abs_diff
  FROM anchor a JOIN current_ratings r ON r.user_id = a.user_id AND r.item_id <> 12
  GROUP BY r.item_id),
stats AS (
  SELECT item_id, co_raters, co_raters / n AS co_occurrence, mean_abs_diff, 1.0 - mean_abs_diff / 4.0 AS similarity
  FROM co, anchor_n)"""

ANCHOR_CO_RATINGS_SQL = f"WITH {_ANCHOR_STATS} SELECT item_id, co_raters, co_occurrence, mean_abs_diff, similarity FROM stats"

SIMILAR_ITEMS_SQL = f"""WITH {_ANCHOR_STATS}
SELECT item_id, similarity, co_occurrence FROM stats
WHERE similarity >= 0.95 AND co_occurrence >= 0.5
ORDER BY similarity DESC, co_occurrence DESC, item_id ASC LIMIT 10"""

TOP_RATED_BY_GENRE_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {_ITEM_STATS}, {GENRE_BRIDGE_CTE},
rated AS (SELECT s.*, f.title FROM item_stats s JOIN films f ON f.item_id = s.item_id WHERE s.rating_count >= 35),
ranked AS (
  SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre ORDER BY r.avg_rating DESC, r.rating_count DESC,
         r.item_id ASC) AS INTEGER) AS rank, r.item_id, r.title, r.rating_count, r.avg_rating
  FROM rated r JOIN genre_bridge g ON g.item_id = r.item_id)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_RATED_BY_COHORT_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {CLEAN_MEMBERS_CTE},
banded AS (SELECT user_id, occupation, {age_group_sql()} AS age_group FROM clean_members),
stats AS (
  SELECT b.occupation, b.age_group, r.item_id, count(*) AS rating_count, avg(CAST(r.rating AS DOUBLE)) AS avg_rating
  FROM current_ratings r JOIN banded b ON b.user_id = r.user_id GROUP BY 1, 2, 3),
ranked AS (
  SELECT occupation, age_group, CAST(row_number() OVER (PARTITION BY occupation, age_group
         ORDER BY avg_rating DESC, rating_count DESC, item_id ASC) AS INTEGER) AS rank, item_id, rating_count, avg_rating
  FROM stats WHERE rating_count >= 20)
SELECT * FROM ranked WHERE rank <= 5"""

RATING_STATS_BY_GENDER_AGE_BAND_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {CLEAN_MEMBERS_CTE},
per_user AS (SELECT user_id, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS s FROM current_ratings GROUP BY user_id)
SELECT m.gender, {age_group_sql('m.age')} AS age_group,
       count(*) AS members, count(p.n) AS active_members,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS ratings, sum(p.s) / sum(p.n) AS avg_rating
FROM clean_members m LEFT JOIN per_user p ON p.user_id = m.user_id
GROUP BY 1, 2"""

USER_ACTIVITY_PROFILE_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, count(*) AS ratings, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       make_timestamp(min(unix_time) * 1000000) AS first_at, make_timestamp(max(unix_time) * 1000000) AS last_at,
       count(DISTINCT floor(unix_time / 86400)) AS active_days
FROM current_ratings GROUP BY user_id"""

ITEM_DAILY_RATING_COUNTS_SQL = f"""WITH {CURRENT_RATINGS_CTE},
daily AS (
  SELECT item_id, DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) AS day,
         count(*) AS ratings, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM current_ratings GROUP BY 1, 2)
SELECT item_id, day, ratings, avg_rating,
       CAST(sum(ratings) OVER (PARTITION BY item_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS cumulative_ratings
FROM daily"""

ITEM_RATING_HISTOGRAM_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT item_id, """ + ", ".join(f"count(*) FILTER (WHERE rating = {s}) AS stars_{s}" for s in range(1, 6)) + """,
       count(*) AS ratings
FROM current_ratings GROUP BY item_id"""

GENRE_RATING_TREND_MONTHLY_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {GENRE_BRIDGE_CTE}
SELECT g.genre, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(r.unix_time / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS ratings, avg(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM current_ratings r JOIN genre_bridge g ON g.item_id = r.item_id
GROUP BY 1, 2"""

SIMILAR_ITEMS_ALL_ANCHORS_SQL = f"""WITH {CURRENT_RATINGS_CTE},
n AS (SELECT item_id, count(*) AS n FROM current_ratings GROUP BY item_id),
co AS (
  SELECT a.item_id AS anchor_id, r.item_id, count(*) AS co_raters,
         avg(abs(CAST(a.rating AS DOUBLE) - CAST(r.rating AS DOUBLE))) AS mean_abs_diff
  FROM current_ratings a JOIN current_ratings r ON r.user_id = a.user_id AND r.item_id <> a.item_id
  GROUP BY 1, 2),
scored AS (
  SELECT CAST(co.anchor_id AS BIGINT) AS anchor_id, CAST(co.item_id AS BIGINT) AS item_id,
         1.0 - mean_abs_diff / 4.0 AS similarity, co_raters / n.n AS co_occurrence
  FROM co JOIN n ON n.item_id = co.anchor_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY similarity DESC, co_occurrence DESC, item_id ASC) AS rn
  FROM scored WHERE similarity >= 0.95 AND co_occurrence >= 0.5)
SELECT anchor_id, item_id, similarity, co_occurrence FROM ranked WHERE rn <= 10"""
