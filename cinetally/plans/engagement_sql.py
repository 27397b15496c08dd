"""Reference SQL (DuckDB dialect) for retention, prior standing and activity after each run."""

from cinetally.plans.loads_sql import CURRENT_RATINGS_CTE, VALID_RATINGS_CTE

MEMBER_RETENTION_COHORTS_SQL = f"""WITH {VALID_RATINGS_CTE},
active AS (
  SELECT DISTINCT user_id, date_trunc('month', DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER)) AS month
  FROM valid_ratings),
began AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS members FROM began GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       any_value(members) AS cohort_members, count(*) AS active_members
FROM active JOIN began USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""

RATING_PRIOR_STANDING_SQL = f"""WITH {CURRENT_RATINGS_CTE},
spans AS (
  SELECT user_id, item_id, rating, unix_time AS since,
         lead(unix_time) OVER (PARTITION BY user_id, item_id ORDER BY unix_time) AS until
  FROM (SELECT user_id, item_id, unix_time, arg_max(rating, seq) AS rating FROM valid_ratings GROUP BY ALL) t),
film AS (
  SELECT c.user_id, c.item_id, count(*) AS n, avg(CAST(s.rating AS DOUBLE)) AS mean
  FROM current_ratings c JOIN spans s ON s.item_id = c.item_id AND s.since < c.unix_time AND (s.until IS NULL OR s.until >= c.unix_time)
  GROUP BY ALL),
member AS (
  SELECT c.user_id, c.item_id, count(*) AS n, avg(CAST(s.rating AS DOUBLE)) AS mean
  FROM current_ratings c JOIN spans s ON s.user_id = c.user_id AND s.since < c.unix_time AND (s.until IS NULL OR s.until >= c.unix_time)
  GROUP BY ALL)
SELECT c.user_id, c.item_id, c.rating, coalesce(film.n, 0) AS film_ratings, film.mean AS film_avg,
       coalesce(member.n, 0) AS member_ratings, member.mean AS member_avg
FROM current_ratings c LEFT JOIN film USING (user_id, item_id) LEFT JOIN member USING (user_id, item_id)"""

RUN_INTERVAL_ACTIVITY_SQL = f"""WITH {CURRENT_RATINGS_CTE},
runs AS (SELECT run_id, min(epoch_us(requested_at)) AS t, timezone('UTC', min(requested_at)) AS interval_start
         FROM search_responses GROUP BY run_id),
rated AS (
  SELECT run_id, count(*) AS n, count(DISTINCT user_id) AS raters
  FROM runs JOIN current_ratings c ON c.unix_time * 1000000 >= t AND c.unix_time * 1000000 < t + 86400000000 GROUP BY run_id),
fetched AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE http_status <> 200 OR html IS NULL) AS failed
  FROM runs JOIN web_pages ON epoch_us(fetched_at) >= t AND epoch_us(fetched_at) < t + 86400000000 GROUP BY run_id)
SELECT run_id, interval_start, coalesce(rated.n, 0) AS ratings, coalesce(raters, 0) AS raters,
       coalesce(fetched.n, 0) AS fetches, coalesce(failed, 0) AS failed_fetches
FROM runs LEFT JOIN rated USING (run_id) LEFT JOIN fetched USING (run_id)"""
