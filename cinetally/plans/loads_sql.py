"""Reference SQL (DuckDB dialect) for the load jobs, used by the tests as an independent check.

Each constant is a complete query over the raw tables registered as views under
their own names. The building blocks are CTE texts shared with the report SQL.
"""

from cinetally.sources.tables import GENRES

# Unicode white space (and the ASCII separators \x1c-\x1f) for stripping text.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


CLEAN_MEMBERS_CTE = f"""
member_norm AS (
  SELECT user_id,
         CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
         CASE WHEN upper({strip_sql('gender')}) IN ('M', 'F') THEN upper({strip_sql('gender')}) END AS gender,
         nullif(lower({strip_sql('occupation')}), '') AS occupation,
         zip_code
  FROM members WHERE user_id IS NOT NULL),
member_distinct AS (SELECT DISTINCT * FROM member_norm),
clean_members AS (
  SELECT * FROM member_distinct
  WHERE user_id IN (SELECT user_id FROM member_distinct GROUP BY user_id HAVING count(*) = 1))
"""

VALID_RATINGS_CTE = """
valid_ratings AS (
  SELECT seq, user_id, item_id, rating,
         CASE WHEN unix_time >= 100000000000 THEN unix_time // 1000 ELSE unix_time END AS unix_time
  FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    AND rating BETWEEN 1 AND 5 AND unix_time IS NOT NULL)
"""

CURRENT_RATINGS_CTE = VALID_RATINGS_CTE + """,
current_ratings AS (
  SELECT user_id, item_id, rating, unix_time, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY unix_time DESC, seq DESC) AS rn
    FROM valid_ratings) t
  WHERE rn = 1)
"""

_NO_FLAG = " AND ".join(f'coalesce("{g}" = 1, false) = false' for g in GENRES)
GENRE_BRIDGE_CTE = (
    "genre_bridge AS (\n"
    + "\n  UNION ALL ".join(f"SELECT item_id, '{g}' AS genre FROM films WHERE \"{g}\" = 1" for g in GENRES)
    + f"\n  UNION ALL SELECT item_id, '' AS genre FROM films WHERE {_NO_FLAG})\n"
)

def age_group_sql(age: str = "age") -> str:
    return (f"CASE WHEN {age} < 20 THEN 'Under 20' WHEN {age} < 25 THEN '20-24' "
            f"WHEN {age} < 35 THEN '25-34' WHEN {age} < 45 THEN '35-44' ELSE '45 and older' END")

MEMBER_FILE_LOAD_SQL = f"WITH {CLEAN_MEMBERS_CTE} SELECT user_id, age, gender, occupation, zip_code FROM clean_members"

RATING_FEED_LOAD_SQL = f"WITH {VALID_RATINGS_CTE} SELECT seq, user_id, item_id, rating, unix_time FROM valid_ratings"

CURRENT_RATINGS_SQL = f"WITH {CURRENT_RATINGS_CTE} SELECT user_id, item_id, rating, unix_time, seq FROM current_ratings"

_GENRE_LIST = "list_filter([" + ", ".join(f"CASE WHEN \"{g}\" = 1 THEN '{g}' END" for g in GENRES) + "], lambda x: x IS NOT NULL)"
_BAD_FLAGS = " + ".join(f'(CASE WHEN "{g}" IS NULL OR "{g}" NOT IN (0, 1) THEN 1 ELSE 0 END)' for g in GENRES)

FILM_CATALOG_LOAD_SQL = f"""
SELECT item_id, title,
       CASE WHEN regexp_matches(release_date, '^[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}$')
            THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END AS release_date,
       {_GENRE_LIST} AS genres,
       CAST({_BAD_FLAGS} AS INTEGER) AS bad_flags
FROM films
"""
