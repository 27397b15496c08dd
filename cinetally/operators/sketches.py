"""Approximate aggregates with stated error bounds.

* distinct counts: DataSketches HyperLogLog (``hll_sketch_agg``), merged map-side.
  A sketch keeps exact hash coupons while a group is small and turns into a
  dense register array only as it grows, so small groups are (almost) exact and
  large ones have a relative standard error of about 1.04 / sqrt(2^lg_k);
* quantiles: Greenwald-Khanna (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = 16, out: str = "estimate"):
    """Estimated number of distinct ``value`` per group (HLL sketch with 2^lg_k registers).

    lg_k = 16 gives about 0.4% relative standard error for large groups.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
    return df.groupBy(*keys).agg(est.alias(out))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability: ``q`` and a value of the column at about that rank (error n/accuracy ranks)."""
    est = df.agg(F.percentile_approx(value, list(probs), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return est.select(F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_i", "_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.value").alias("value")
    )
