"""Reference SQL (DuckDB dialect) for the article queries that need no HTML parsing."""

_BODY_TYPE = ('{"matches":[{"post_url":"VARCHAR","cover_image":"VARCHAR","title":"VARCHAR",'
              '"excerpt":"VARCHAR","published_date":"VARCHAR"}]}')

USABLE_RESPONSES_CTE = f"""
checked AS (
  SELECT *, http_status = 200 AND body IS NOT NULL
            AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS usable
  FROM search_responses),
usable AS (
  SELECT *, json_transform(body, '{_BODY_TYPE}').matches AS m FROM checked WHERE usable)
"""

_HITS = f"""{USABLE_RESPONSES_CTE},
hits AS (
  SELECT response_id, run_id, source_host, keyword, keyword_pos, CAST(hit_pos AS INTEGER) AS hit_pos,
         h.post_url, h.cover_image, h.title, h.excerpt, h.published_date
  FROM (SELECT *, unnest(range(1, len(m) + 1)) AS hit_pos, unnest(m) AS h FROM usable WHERE len(m) > 0) t)"""

SEARCH_HITS_PARSE_SQL = f"WITH {_HITS} SELECT * FROM hits"

FIRST_HITS_PER_KEYWORD_SQL = f"WITH {_HITS} SELECT * FROM hits WHERE hit_pos <= 5"

ARTICLE_RECORDS_CTE = f"""{_HITS},
records AS (
  SELECT run_id, keyword_pos, hit_pos, title, post_url, published_date AS created_at, excerpt AS short_desc,
         keyword AS company, source_host AS source
  FROM hits WHERE hit_pos <= 5 AND title IS NOT NULL AND excerpt IS NOT NULL AND post_url IS NOT NULL),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, title, short_desc ORDER BY keyword_pos, hit_pos) AS rn
    FROM records) t WHERE rn = 1),
numbered AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY created_at ASC NULLS LAST, keyword_pos,
         hit_pos) AS INTEGER) AS position, keyword_pos, hit_pos, title, post_url, created_at, short_desc, company, source
  FROM firsts)"""

ARTICLE_RECORDS_CLEAN_SQL = f"WITH {ARTICLE_RECORDS_CTE} SELECT * FROM numbered"

SEARCH_FAILURES_BY_HOST_SQL = f"""WITH {USABLE_RESPONSES_CTE},
sized AS (SELECT c.source_host, CAST(timezone('UTC', c.requested_at) AS DATE) AS day, c.http_status, c.usable,
                 coalesce(len(u.m), 0) AS n_hits
          FROM checked c LEFT JOIN usable u ON u.response_id = c.response_id)
SELECT source_host, day, count(*) AS requests,
       count(*) FILTER (WHERE http_status <> 200) AS http_failed,
       count(*) FILTER (WHERE http_status = 200 AND NOT usable) AS unparsable,
       count(*) FILTER (WHERE usable AND n_hits = 0) AS empty,
       CAST(coalesce(sum(n_hits) FILTER (WHERE usable), 0) AS BIGINT) AS hits
FROM sized GROUP BY 1, 2"""

WATCHLIST_HIT_COVERAGE_SQL = f"""WITH {ARTICLE_RECORDS_CTE},
searched AS (
  SELECT lower(c.keyword) AS k, count(DISTINCT c.run_id) AS runs_searched,
         count(DISTINCT CASE WHEN c.usable AND coalesce(len(u.m), 0) > 0 THEN c.run_id END) AS runs_with_hits,
         max(CASE WHEN c.usable AND coalesce(len(u.m), 0) > 0 THEN CAST(timezone('UTC', c.requested_at) AS DATE) END)
           AS last_hit_day
  FROM checked c LEFT JOIN usable u ON u.response_id = c.response_id GROUP BY 1),
ingested AS (SELECT lower(company) AS k, count(*) AS articles FROM numbered GROUP BY 1)
SELECT w.keyword_id, w.keyword, coalesce(s.runs_searched, 0) AS runs_searched,
       coalesce(s.runs_with_hits, 0) AS runs_with_hits, coalesce(i.articles, 0) AS articles, s.last_hit_day
FROM watchlist w LEFT JOIN searched s ON s.k = lower(w.keyword) LEFT JOIN ingested i ON i.k = lower(w.keyword)
WHERE w.active"""
