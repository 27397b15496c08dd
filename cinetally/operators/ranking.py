"""Top-k, top-n per group, ties-kept maxima and keep-first deduplication.

Each is written so that Catalyst can plan it without a full sort:
``orderBy().limit()`` becomes ``TakeOrderedAndProject``, and a filter on
``row_number``/``rank`` becomes a ``WindowGroupLimit`` that also trims each
group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (add a unique last key for a stable cut)."""
    return df.orderBy(*order_by).limit(k)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str | None = None
) -> DataFrame:
    """The first ``n`` rows of each group; ``rank_col`` keeps the 1-based position."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def top_with_ties(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Every row that ranks first in its group; tied rows all stay."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order_by`` order (``dropDuplicates`` keeps any row)."""
    return top_n_per_group(df, keys, order_by, 1)


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``newest_first`` columns, compared in order.

    Written as a ``max`` over a struct so that each map task reduces its rows per
    key before the shuffle; a hot key never gathers its raw rows in one task.
    """
    others = [c for c in df.columns if c not in keys and c not in newest_first]
    best = F.max(F.struct(*[F.col(c) for c in newest_first], *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in newest_first + others])
