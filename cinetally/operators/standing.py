"""How things stood just before a moment: sums of all earlier changes, for many moments at once.

Joining each moment with all earlier changes would grow with the square of the data. Here
changes and moments are put in one order and summed in a single pass, which needs no join
and splits a key with very many changes over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.ordered import with_sums_before


def sums_before(asked: DataFrame, changes: DataFrame, keys: Sequence[str], at: str, values: Sequence[str]) -> DataFrame:
    """``asked`` with each of ``values``: its sum over the changes with equal ``keys`` and a smaller ``at``.

    Both tables have the columns ``keys`` and ``at``, none of them NULL. Changes at the same
    moment are not seen, and without earlier changes a sum is 0.
    """
    rows = changes.groupBy(*keys, at).agg(*[F.sum(v).alias(v) for v in values]).withColumn("_asked", F.lit(False))
    moments = asked.withColumns({v: F.lit(0) for v in values}).withColumn("_asked", F.lit(True))
    summed = with_sums_before(moments.unionByName(rows, allowMissingColumns=True), keys, at, {f"_earlier_{v}": v for v in values})
    return summed.filter("_asked").select(*asked.columns, *[F.col(f"_earlier_{v}").alias(v) for v in values])
