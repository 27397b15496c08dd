"""Reference SQL (DuckDB dialect) for the backfilled reports: every run day computed on its own."""

from cinetally.plans.loads_sql import VALID_RATINGS_CTE

TOP_RATED_BACKFILL_SQL = f"""WITH {VALID_RATINGS_CTE},
days AS (
  SELECT DISTINCT CAST(requested_at AS DATE) AS run_day FROM search_responses
  WHERE isodow(CAST(requested_at AS DATE)) <= 5),
seen AS (
  SELECT run_day, item_id, rating, row_number() OVER (
    PARTITION BY run_day, user_id, item_id ORDER BY unix_time DESC, seq DESC) AS rn
  FROM valid_ratings JOIN days ON unix_time <= (run_day - DATE '1970-01-01') * 86400 + 52200),
stats AS (
  SELECT run_day, item_id, count(*) AS rating_count, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM seen WHERE rn = 1 GROUP BY run_day, item_id HAVING count(*) >= 35),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY run_day ORDER BY avg_rating DESC, rating_count DESC, item_id) AS place
  FROM stats)
SELECT run_day, place, item_id, title, rating_count, avg_rating FROM placed JOIN films USING (item_id) WHERE place <= 20"""
