"""JSON record files: every column present, NULL written as JSON null, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_records(df: DataFrame, path: str) -> None:
    """One JSON object per row; NULL fields are kept as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON records read with a declared schema; malformed lines fail the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
