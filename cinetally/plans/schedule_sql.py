"""Reference SQL (DuckDB dialect) for the working-day jobs."""

from cinetally.plans.loads_sql import CURRENT_RATINGS_CTE

_UTC_DAY = "DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER)"

WORKING_DAY_RATINGS_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT user_id, item_id, rating, unix_time, CAST(isodow(d) - 1 AS INTEGER) AS weekday
FROM (SELECT *, {_UTC_DAY} AS d FROM current_ratings) t WHERE isodow(d) <= 5"""

NEXT_WORKING_DAY_SQL = f"""WITH {CURRENT_RATINGS_CTE},
days AS (SELECT DISTINCT {_UTC_DAY} AS day FROM current_ratings),
c AS (SELECT day, day + 1 AS cand FROM days)
SELECT day,
       CASE isodow(cand) WHEN 6 THEN cand + 2 WHEN 7 THEN cand + 1 ELSE cand END AS next_monday_rule,
       CASE WHEN isodow(cand) >= 6 THEN cand + 3 ELSE cand END AS next_plus3_rule
FROM c"""

_FIRST_REQUEST = """first_request AS (
  SELECT run_id, timezone('UTC', min(requested_at)) AS t FROM search_responses GROUP BY run_id)"""

RUN_DAILY_INTERVAL_SQL = f"""WITH {_FIRST_REQUEST},
s AS (SELECT run_id, greatest(t, TIMESTAMP '2025-03-01 00:00:00') AS interval_start FROM first_request)
SELECT run_id, interval_start, interval_start + INTERVAL 1 DAY AS interval_end
FROM s WHERE interval_start <= TIMESTAMP '2026-03-01 00:00:00'"""

RUN_DAY_KEY_SQL = f"""WITH {_FIRST_REQUEST}
SELECT run_id, strftime(t, '%Y-%m-%d') AS day_key,
       date_trunc('day', t) + INTERVAL 13 HOUR + INTERVAL 30 MINUTE + (t - date_trunc('minute', t)) AS scheduled_at,
       isodow(t) <= 5 AS working_day
FROM first_request"""
