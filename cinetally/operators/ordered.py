"""Scans in a global order without a single-task window.

An unpartitioned window (``row_number().over(Window.orderBy(x))``) sends every row
to one task. Here Spark's range partitioner deals the rows into sorted ranges, which
are written once to the checkpoint folder, so that all later steps see the same order.
Each range is numbered or scanned in its own task, and a table with one row per
range, small enough to broadcast, carries the totals of all earlier ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.operators.lineage import materialize

# monotonically_increasing_id holds the partition above this bit and the position in it below.
_POSITION_BITS = 33

Order = str | Column | Sequence[str | Column]


def _in_ranges(df: DataFrame, order_by: Order, buckets: int | None) -> DataFrame:
    """``df`` with ``_range``, which rises with the order, and ``_place``, the 0-based place in the range."""
    keys = list(order_by) if isinstance(order_by, (list, tuple)) else [order_by]
    dealt = df.repartitionByRange(buckets, *keys).sortWithinPartitions(*keys) if buckets else df.orderBy(*keys)
    rows = materialize(dealt.withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    return rows.withColumns({
        "_range": F.shiftright("_mid", _POSITION_BITS),
        "_place": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    }).drop("_mid")


def _with_earlier(rows: DataFrame, value: Column, combine: Callable[[str], Column]) -> DataFrame:
    """Add ``_earlier``, the ranges' ``value`` combined over all earlier ranges, and ``_all``, over all ranges."""
    per_range = rows.groupBy("_range").agg(value.alias("_value"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = per_range.select("_range", combine("_value").over(before).alias("_earlier"),
                              combine("_value").over(Window.partitionBy(F.lit(0))).alias("_all"))
    return rows.join(F.broadcast(totals), "_range")


def with_ordinal(df: DataFrame, order_by: Order, ordinal_col: str = "ordinal", total_col: str | None = None,
                 buckets: int | None = None) -> DataFrame:
    """Number rows 1..n consecutively in ``order_by`` order, which should be unique.

    ``total_col``, if given, receives n. ``buckets`` sets the number of ranges; by
    default it follows the session's shuffle partitions.
    """
    rows = _with_earlier(_in_ranges(df, order_by, buckets), F.count(F.lit(1)), F.sum)
    out = rows.withColumn(ordinal_col, F.coalesce("_earlier", F.lit(0)) + F.col("_place") + 1)
    if total_col:
        return out.withColumn(total_col, F.col("_all")).select(*df.columns, ordinal_col, total_col)
    return out.select(*df.columns, ordinal_col)


def with_running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                            buckets: int | None = None) -> DataFrame:
    """``out_col`` = greatest ``value_col`` over all rows earlier in ``order_col`` order (NULL for the first)."""
    rows = _with_earlier(_in_ranges(df, order_col, buckets), F.max(value_col), F.max)
    before = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(out_col, F.greatest(F.max(value_col).over(before), F.col("_earlier"))).select(
        *df.columns, out_col)


def with_running_count(df: DataFrame, order_col: str, flag_col: str, out_col: str,
                       buckets: int | None = None) -> DataFrame:
    """``out_col`` = number of rows with ``flag_col`` true at or before this row in ``order_col`` order."""
    flagged = F.count_if(F.col(flag_col).cast("boolean"))
    rows = _with_earlier(_in_ranges(df, order_col, buckets), flagged, F.sum)
    upto = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(out_col, flagged.over(upto) + F.coalesce("_earlier", F.lit(0))).select(*df.columns, out_col)


def with_running_sum(df: DataFrame, order_by: Order, value_col: str, out_col: str, buckets: int | None = None) -> DataFrame:
    """``out_col`` = sum of ``value_col`` over all rows earlier in ``order_by`` order (0 for the first)."""
    rows = _with_earlier(_in_ranges(df, order_by, buckets), F.sum(value_col), F.sum)
    before = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(out_col, F.coalesce(F.sum(value_col).over(before), F.lit(0)) + F.coalesce("_earlier", F.lit(0))).select(
        *df.columns, out_col)


def _sums_in_order(keys: Sequence[str], at: str, sums: dict[str, str]):
    """Adds to sorted rows the sums over the task's earlier rows with equal ``keys`` and a smaller ``at``, and the task's number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        last = None  # keys and moment of the row before
        total, before = dict.fromkeys(sums, 0), dict.fromkeys(sums, 0)  # its key's sums so far, and before its moment
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in [*keys, at]]
            differs = np.zeros((len(columns), n), bool)
            for k, column in enumerate(columns):
                differs[k, 1:] = column[1:] != column[:-1]
                differs[k, 0] = last is None or column[0] != last[k]
            last = [column[-1] for column in columns]
            new_key, new_moment = differs[:-1].any(axis=0), differs.any(axis=0)
            key_start, moment_start = (np.maximum.accumulate(np.where(new, np.arange(n), 0)) for new in (new_key, new_moment))
            old_key, old_moment = ~np.logical_or.accumulate(new_key), ~np.logical_or.accumulate(new_moment)
            found = []
            for name, value in sums.items():
                upto = np.concatenate([[0], np.cumsum(batch.column(value).to_numpy(zero_copy_only=False))])
                earlier = upto[moment_start] - upto[key_start] + np.where(old_key, total[name], 0)
                earlier[old_moment] = before[name]
                total[name] = upto[-1] - upto[key_start[-1]] + (total[name] if old_key[-1] else 0)
                before[name] = earlier[-1]
                found.append(pa.array(earlier))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found, pa.array(np.full(n, task))], names=[*batch.schema.names, *sums, "_range"])

    return run


def with_sums_before(df: DataFrame, keys: Sequence[str], at: str, sums: dict[str, str]) -> DataFrame:
    """``df`` with each column of ``sums``: the named column's sum over the rows with equal ``keys`` and a smaller ``at``.

    None of the columns read is NULL. The task that sorts a range also sums it, so each row is shuffled once,
    and a key with very many rows is still spread over several tasks.
    """
    kinds = df.select(*[F.sum(v).alias(out) for out, v in sums.items()]).schema.fields
    schema = T.StructType([*df.schema.fields, *kinds, T.StructField("_range", T.LongType())])
    rows = materialize(df.orderBy(*keys, at).mapInArrow(_sums_in_order(keys, at, sums), schema), "ordered")
    # A range lacks the earlier sums of the key it begins with only, so at most one row per range is left here.
    per_range = rows.groupBy("_range", *keys).agg(*[F.sum(v).alias(f"_of_{out}") for out, v in sums.items()])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begun = per_range.select("_range", *keys, F.count("*").over(earlier).alias("_ranges"),
                             *[F.sum(f"_of_{out}").over(earlier).alias(f"_before_{out}") for out in sums]).filter("_ranges > 0")
    return rows.join(F.broadcast(begun), ["_range", *keys], "left").select(
        *df.columns, *[(F.col(out) + F.coalesce(f"_before_{out}", F.lit(0))).alias(out) for out in sums])
