"""Reference SQL (DuckDB dialect) for the rating stream jobs.

When the whole feed arrives in one batch no line is late, so these state the
exact result; with later batches, late lines may be missing from the counts.
"""

from cinetally.plans.loads_sql import CURRENT_RATINGS_SQL, VALID_RATINGS_CTE
from cinetally.plans.rating_reports_sql import ITEM_RATING_STATS_SQL

RATING_STREAM_CURRENT_SQL = CURRENT_RATINGS_SQL

RATING_STREAM_ITEM_STATS_SQL = ITEM_RATING_STATS_SQL

RATING_STREAM_HOURLY_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT item_id, make_timestamp((unix_time // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((unix_time // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS ratings
FROM valid_ratings GROUP BY 1, 2, 3"""

RATING_STREAM_SESSIONS_SQL = f"""WITH {VALID_RATINGS_CTE},
events AS (SELECT DISTINCT user_id, item_id, rating, unix_time FROM valid_ratings),
flagged AS (
  SELECT *, CASE WHEN lag(unix_time) OVER w IS NULL OR unix_time - lag(unix_time) OVER w > 1800 THEN 1 ELSE 0 END
         AS new_session
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY unix_time, item_id, rating)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY unix_time, item_id, rating
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged)
SELECT user_id, make_timestamp(min(unix_time) * 1000000) AS session_start,
       make_timestamp((max(unix_time) + 1800) * 1000000) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, session"""
