"""Reference SQL (DuckDB dialect) for the feed ordinal and the splits."""

from cinetally.plans.loads_sql import CURRENT_RATINGS_CTE, VALID_RATINGS_CTE

FEED_ORDINAL_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT seq, row_number() OVER (ORDER BY seq) AS ordinal FROM valid_ratings"""

KFOLD_SPLIT_SQL = f"""WITH {CURRENT_RATINGS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY seq) AS o, count(*) OVER () AS n FROM current_ratings),
blocks AS (SELECT *, CAST(((o - 1) * 5) // n + 1 AS INTEGER) AS block FROM numbered),
folds AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS fold)
SELECT f.fold, CASE WHEN f.fold = b.block THEN 'test' ELSE 'train' END AS split,
       b.user_id, b.item_id, b.rating, b.unix_time
FROM blocks b CROSS JOIN folds f"""

HOLDOUT_SPLIT_SQL = f"""WITH {CURRENT_RATINGS_CTE},
per_user AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS r FROM current_ratings),
holdouts AS (SELECT * FROM (VALUES ('a', 1, 10, 100000), ('b', 11, 20, 100000)) v(holdout, start, stop, max_test)),
eligible AS (
  SELECT h.holdout, p.user_id, p.item_id, h.max_test,
         row_number() OVER (PARTITION BY h.holdout ORDER BY p.seq) AS taken
  FROM per_user p JOIN holdouts h ON p.r BETWEEN h.start AND h.stop),
tests AS (SELECT holdout, user_id, item_id FROM eligible WHERE max_test <= 0 OR taken <= max_test)
SELECT h.holdout, CASE WHEN t.user_id IS NOT NULL THEN 'test' ELSE 'train' END AS split,
       c.user_id, c.item_id, c.rating, c.unix_time
FROM current_ratings c CROSS JOIN holdouts h
LEFT JOIN tests t ON t.holdout = h.holdout AND t.user_id = c.user_id AND t.item_id = c.item_id"""
