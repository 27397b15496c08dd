"""A filter of fixed size that spares rows a shuffle before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter takes this many bits (8 MB) for any number of keys.
FILTER_BITS = 2**26


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key.cast("long")), F.lit(FILTER_BITS)) + 1


def maybe_among(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``df`` with a boolean ``maybe``: false only where ``key`` is not in ``wanted`` (one column).

    Each wanted key sets one bit, so the more keys there are, the more others pass; with
    very many the filter spares nothing but stays right. NULL keys are never among them.
    """
    slot = _slot(F.col(wanted.columns[0]))
    bits = wanted.dropna().groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    at = F.bitmap_bit_position(_slot(F.col(key)))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.withColumn("_bucket", F.bitmap_bucket_number(_slot(F.col(key)))).join(F.broadcast(bits), "_bucket", "left")
    found = F.col(key).isNotNull() & (F.shiftrightunsigned(byte, 0).bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0)
    return marked.withColumn("maybe", F.coalesce(found, F.lit(False))).drop("_bucket", "_bits")
