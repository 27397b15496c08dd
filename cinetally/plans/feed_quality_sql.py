"""Reference SQL (DuckDB dialect) for the feed checks."""

from cinetally.plans.loads_sql import CLEAN_MEMBERS_CTE, VALID_RATINGS_CTE

RATING_ORPHANS_SQL = f"""WITH {VALID_RATINGS_CTE}, {CLEAN_MEMBERS_CTE},
orphans AS (
  SELECT 'unknown_user' AS kind, user_id AS id, seq FROM valid_ratings
  WHERE user_id NOT IN (SELECT user_id FROM clean_members)
  UNION ALL
  SELECT 'unknown_item' AS kind, item_id AS id, seq FROM valid_ratings
  WHERE item_id NOT IN (SELECT item_id FROM films))
SELECT kind, count(*) AS lines, count(DISTINCT id) AS distinct_ids, min(seq) AS first_seq FROM orphans GROUP BY kind"""

FEED_LATENESS_PROFILE_SQL = f"""WITH {VALID_RATINGS_CTE},
scanned AS (
  SELECT seq, unix_time,
         max(unix_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM valid_ratings)
SELECT DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) AS day, count(*) AS lines,
       count(*) FILTER (WHERE newest - unix_time > 3600) AS late_lines,
       max(newest - unix_time) FILTER (WHERE newest - unix_time > 3600) AS max_lag_seconds
FROM scanned GROUP BY 1"""
