"""Reference SQL (DuckDB dialect) for the export and rerun jobs."""

from cinetally.plans.rating_reports_sql import TOP_GENRES_BY_COHORT_SQL, TOP_RATED_ITEMS_SQL

REPORT_JSON_EXPORT_SQL = TOP_RATED_ITEMS_SQL

RESULT_TABLE_APPEND_RERUN_SQL = (
    f"SELECT * FROM ({TOP_GENRES_BY_COHORT_SQL}) a UNION ALL SELECT * FROM ({TOP_GENRES_BY_COHORT_SQL}) b"
)
