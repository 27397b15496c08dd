"""Result tables on plain files: create-if-absent, append with ids, and upsert.

A table is a folder of numbered parts. An *append* writes the next
``part=NNNNNN`` folder; an *upsert* writes the next ``version=NNNNNN`` folder
holding the whole merged table, so the folder being read is never overwritten.
A part or version counts only once Spark's committer has written its
``_SUCCESS`` file, so a failed write leaves the table as it was. The table is
read as its newest complete version plus every complete part written after it.
One writer per table is assumed. Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.ordered import with_ordinal
from cinetally.sinks import files

_PART = "part="
_VERSION = "version="


def _numbered(names: Sequence[str], prefix: str) -> list[int]:
    nums = [n[len(prefix):].split("-")[0] for n in names if n.startswith(prefix)]
    return sorted({int(d) for d in nums if d.isdigit()})


class ResultTable:
    """A keyed or append-only result table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    # ---- layout -------------------------------------------------------------
    def _complete_folders(self, prefix: str) -> dict[int, str]:
        """Number -> first complete folder (retries of a part carry a ``-k`` suffix)."""
        out: dict[int, str] = {}
        complete = files.folders_with_file(self.spark, self.path, "_SUCCESS")
        for name in sorted(complete):
            if not name.startswith(prefix):
                continue
            digits = name[len(prefix):].split("-")[0]
            if digits.isdigit() and int(digits) not in out:
                out[int(digits)] = name
        return out

    def _complete(self, prefix: str) -> list[int]:
        return sorted(self._complete_folders(prefix))

    def _next_number(self) -> int:
        names = files.list_subfolders(self.spark, self.path)
        used = _numbered(names, _PART) + _numbered(names, _VERSION)
        return (max(used) + 1) if used else 1

    def exists(self) -> bool:
        return bool(self._complete(_VERSION) or self._complete(_PART))

    # ---- reading ------------------------------------------------------------
    def has_part(self, number: int) -> bool:
        return number in self._complete(_PART)

    def part_numbers(self) -> set[int]:
        """Numbers of the complete parts."""
        return set(self._complete(_PART))

    def read(self, upto: int | None = None) -> DataFrame:
        """The table's rows: the newest complete version and the parts after it.

        ``upto`` reads the table as it was after part ``upto``: versions and parts
        with larger numbers are ignored.
        """
        versions = {n: v for n, v in self._complete_folders(_VERSION).items() if upto is None or n <= upto}
        base = max(versions) if versions else 0
        paths = [f"{self.path}/{versions[base]}"] if versions else []
        parts = self._complete_folders(_PART)
        paths += [f"{self.path}/{parts[n]}" for n in sorted(parts) if n > base and (upto is None or n <= upto)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # ---- writing ------------------------------------------------------------
    def ensure(self) -> None:
        """Create the table, empty and typed, if it has no complete version or part."""
        if not self.exists():
            self.spark.createDataFrame([], self.schema).write.mode("errorifexists").parquet(
                f"{self.path}/{_VERSION}{self._next_number():06d}"
            )

    def _write(self, df: DataFrame, prefix: str) -> None:
        cols = [f.name for f in self.spark.createDataFrame([], self.schema).schema.fields]
        df.select(*cols).write.mode("errorifexists").parquet(f"{self.path}/{prefix}{self._next_number():06d}")

    def append(self, df: DataFrame) -> None:
        """Plain insert: a rerun adds the same rows again."""
        self._write(df, _PART)

    def replace_with(self, df: DataFrame, number: int | None = None) -> None:
        """Write ``df`` as a full version (the caller derives it from :meth:`read`).

        By default it takes the next number. A given ``number`` says the version
        covers all parts up to that number; it is skipped if already complete.
        """
        if number is None:
            self._write(df, _VERSION)
        elif number not in self._complete(_VERSION):
            self._write_attempt(df, _VERSION, number)

    def _write_attempt(self, df: DataFrame, prefix: str, number: int) -> None:
        """Write folder ``number``; a failed earlier attempt stays in place and this one gets a ``-k`` suffix."""
        names = files.list_subfolders(self.spark, self.path)
        stem = f"{prefix}{number:06d}"
        attempt = sum(1 for n in names if n == stem or n.startswith(stem + "-"))
        suffix = f"-{attempt + 1}" if attempt else ""
        cols = [f.name for f in self.spark.createDataFrame([], self.schema).schema.fields]
        df.select(*cols).write.mode("errorifexists").parquet(f"{self.path}/{stem}{suffix}")

    def write_part_once(self, df: DataFrame, number: int) -> bool:
        """Write part ``number`` unless a complete copy exists; returns whether it wrote.

        Used for micro-batches: a replayed batch id finds its part complete and is
        skipped. A failed earlier attempt is left in place (it has no ``_SUCCESS``)
        and the retry writes beside it.
        """
        if number in self._complete(_PART):
            return False
        self._write_attempt(df, _PART, number)
        return True


def _max_id(df: DataFrame, id_col: str) -> int:
    """Greatest id of a table (0 when empty); a single scalar aggregate."""
    return int(df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0])


def append_with_ids(table: ResultTable, rows: DataFrame, order_col: str, id_col: str = "id") -> None:
    """Append ``rows`` with ids above every existing id, increasing in ``order_col`` order."""
    table.ensure()
    top = _max_id(table.read(), id_col)
    numbered = with_ordinal(rows, order_col, "_ord")
    table.append(numbered.withColumn(id_col, F.lit(top) + F.col("_ord")))


def merge_keyed(
    old: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_col: str,
    id_col: str = "id",
    null_matches: bool = False,
) -> DataFrame:
    """Upsert ``batch`` into ``old`` on ``keys``, keeping ids stable.

    Matching rows take the batch's values and keep their id; new keys get ids from
    ``max(id) + 1`` on, in ``order_col`` order; old rows absent from the batch stay.
    By default a NULL key never matches, as under a unique constraint; with
    ``null_matches`` NULL equals NULL, so a rerun of the same batch changes
    nothing. Raises if the batch repeats a key.
    """
    non_null = F.lit(True)
    if not null_matches:
        for k in keys:
            non_null = non_null & F.col(k).isNotNull()
    dup = batch.filter(non_null).groupBy(*keys).count().filter("count > 1")
    if dup.limit(1).count():
        raise ValueError(f"batch repeats a key of {list(keys)}")
    value_cols = [c for c in batch.columns if c not in keys]
    b = batch.alias("b")
    o = old.select(id_col, *keys).alias("o")
    if null_matches:
        cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    else:
        cond = [F.col(f"b.{k}") == F.col(f"o.{k}") for k in keys]
    matched = b.join(o, cond, "left").select(*[F.col(f"b.{c}") for c in batch.columns], F.col(f"o.{id_col}"))
    top = _max_id(old, id_col)
    fresh = with_ordinal(matched.filter(F.col(id_col).isNull()).drop(id_col), order_col, "_ord")
    fresh = fresh.withColumn(id_col, F.lit(top) + F.col("_ord")).drop("_ord")
    updated = matched.filter(F.col(id_col).isNotNull())
    kept = old.alias("o").join(b, cond, "left_anti")
    cols = [id_col, *keys, *value_cols]
    return kept.select(*cols).unionByName(updated.select(*cols)).unionByName(fresh.select(*cols))


def upsert(table: ResultTable, batch: DataFrame, keys: Sequence[str], order_col: str, id_col: str = "id",
           null_matches: bool = False) -> None:
    """Merge ``batch`` into ``table`` and write the result as the table's next version."""
    table.ensure()
    table.replace_with(merge_keyed(table.read(), batch, keys, order_col, id_col, null_matches))


def text_column(df: DataFrame, name: str, double_cols: Sequence[str] = ()) -> Column:
    """Column ``name`` of ``df`` as text; doubles listed in ``double_cols`` in plain decimal form."""
    from cinetally.functions.text import double_as_text

    col = df[name]
    return (double_as_text(col) if name in double_cols else col.cast("string")).alias(name)


def as_text_columns(df: DataFrame, double_cols: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Every column as text (NULL stays NULL), plus the ``keep`` columns unchanged."""
    return df.select(*[text_column(df, c, double_cols) for c in df.columns if c not in keep], *keep)


class KeyedTable:
    """An upserted table stored as appended batches; a read keeps the newest row per key.

    ``newest_first`` columns decide which row of a key wins, so writing the same
    batch twice, or batches out of order, reads back the same table. Every
    ``compact_every`` parts a full version is written, so reads stay short.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str],
                 newest_first: Sequence[str], compact_every: int = 20):
        self.table = ResultTable(spark, path, schema)
        self.keys = list(keys)
        self.newest_first = list(newest_first)
        self.compact_every = compact_every

    def read(self, upto: int | None = None) -> DataFrame:
        """Newest row per key, optionally as of part ``upto``."""
        from cinetally.operators.ranking import latest_per_key

        rows = self.table.read(upto)
        cols = rows.columns
        return latest_per_key(rows, self.keys, self.newest_first).select(*cols)

    def read_keys(self, keys: DataFrame, upto: int | None = None) -> DataFrame:
        """Newest row of each key present in ``keys``; rows of other keys are dropped before the merge."""
        from cinetally.operators.ranking import latest_per_key

        rows = self.table.read(upto)
        cols = rows.columns
        wanted = rows.join(keys.select(*self.keys).distinct(), self.keys, "left_semi")
        return latest_per_key(wanted, self.keys, self.newest_first).select(*cols)

    def merge_batch(self, df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch (idempotent per ``batch_id``); compact now and then."""
        from cinetally.operators.ranking import latest_per_key

        cols = df.columns
        wrote = self.table.write_part_once(latest_per_key(df, self.keys, self.newest_first).select(*cols),
                                           batch_id + 1)
        if wrote and self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.table.replace_with(self.read(), number=batch_id + 1)
