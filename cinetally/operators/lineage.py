"""Cutting lineage by writing a table into the session's checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cinetally.config import checkpoint_root


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once to a new folder below the checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of recomputing the
    plan) and computes the input exactly once, which ``Dataset.checkpoint`` does not
    guarantee for an unpersisted input. Used for results that are both written and
    returned, and for tables reused across iterations.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str, label: str = "rows") -> DataFrame:
    """``df`` with a number of its own for each row in column ``name``, written once so that every read sees the same."""
    from pyspark.sql import functions as F

    return materialize(df.withColumn(name, F.monotonically_increasing_id()), label)


# Largest row count a per-group table may have to be broadcast by hint.
BROADCAST_MAX_ROWS = 100_000


def small_side(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when its known row count is at most ``max_rows``.

    Beyond that the join is left to adaptive execution, which broadcasts only on
    measured size and otherwise shuffles with skew splitting.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if rows <= max_rows else df
