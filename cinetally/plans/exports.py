"""Result export, quick looks and rerun behaviour of result tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinetally.config import table_path
from cinetally.plans.loads import clean_members, current_ratings_from
from cinetally.plans.rating_reports import TOP_GENRES_TABLE, cohort_genre_report_rows, top_rated
from cinetally.operators.lineage import materialize
from cinetally.sinks.records import read_records, write_records
from cinetally.sinks.tables import ResultTable, append_with_ids
from cinetally.sources.tables import read_table

TOP_RATED_RECORD = "item_id BIGINT, title STRING, rating_count BIGINT, avg_rating DOUBLE"


def report_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the top-rated report as JSON records (nulls kept) and read them back unchanged."""
    rows = top_rated(current_ratings_from(spark, data_dir), read_table(spark, data_dir, "films"))
    path = table_path(spark, f"exports/top_rated/{uuid.uuid4().hex[:12]}", out_dir)
    write_records(rows, path)
    return read_records(spark, path, TOP_RATED_RECORD)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` arbitrary rows, for a quick look."""
    return df.limit(n)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five arbitrary rows of the clean member table."""
    return preview(clean_members(read_table(spark, data_dir, "members")))


def result_table_append_rerun(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the top-genre table, append the report, append it again as a rerun; rows without id."""
    rows = materialize(cohort_genre_report_rows(spark, data_dir))
    name = f"rerun/top_genres/{uuid.uuid4().hex[:12]}"
    table = ResultTable(spark, table_path(spark, name, out_dir), TOP_GENRES_TABLE)
    table.ensure()
    for _ in range(2):
        append_with_ids(table, rows, ["occupation", "age_group", "genre"])
    return table.read().drop("id")
