"""Near-duplicate texts by MinHash with banding (locality-sensitive hashing).

A text's shingles are its distinct runs of ``n`` consecutive words, hashed to 64
bits. The signature holds, for each of ``bands * rows`` hash functions, the
smallest hash over the shingles. Texts that agree on all ``rows`` values of some band become
candidates, and each candidate pair is verified with its exact Jaccard index, so
every reported pair truly meets the threshold. A pair with Jaccard ``J`` becomes
a candidate with probability ``1 - (1 - J**rows)**bands``.

A pair that collides in several bands is kept only at its first colliding
band, so each candidate pair appears once without a separate de-duplication.

Identical texts are first collapsed to one representative, so a text copied many
times is signed and compared once; its copies are expanded again at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.text import words


def shingle_hashes(w: Column, n: int = 5) -> Column:
    """Distinct 64-bit hashes of the ``n``-word shingles of a word array (the whole list if shorter).

    ``w`` should be a column reference: a lambda that read a computed expression
    would recompute it for every position.
    """
    grams = F.when(F.size(w) < n, F.array(F.array_join(w, " "))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.array_join(F.slice(w, i + 1, n), " "))
    )
    return F.array_distinct(F.transform(grams, lambda g: F.xxhash64(g)))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def band_buckets(sets: DataFrame, key: str, hashes: str, bands: int, rows: int) -> DataFrame:
    """``key, _bands, _band, _bucket``: one row per band of each set, with all its band hashes.

    Shingle hashes are exploded and each of the ``bands * rows`` hash functions
    is a generated ``min(xxhash64(h, i))`` aggregate, so the signature stays in
    whole-stage code; a set's rows never leave their partition before the
    partial aggregate.
    """
    length = bands * rows
    exploded = sets.select(key, F.explode(hashes).alias("_h"))
    sig = exploded.groupBy(key).agg(*[F.min(F.xxhash64(F.col("_h"), F.lit(i))).alias(f"_m{i}") for i in range(length)])
    band_hash = [F.xxhash64(F.lit(j), *[F.col(f"_m{j * rows + r}") for r in range(rows)]) for j in range(bands)]
    banded = sig.select(key, F.array(*band_hash).alias("_bands"))
    return banded.select(key, "_bands", F.posexplode("_bands").alias("_band", "_bucket"))


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    min_jaccard: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    rows: int = 5,
) -> DataFrame:
    """Pairs ``(id_a < id_b)`` of texts with Jaccard index of word shingles at least ``min_jaccard``.

    Texts without any word are left out.
    """
    from cinetally.operators.lineage import materialize

    keyed = docs.select(id_col, F.xxhash64(F.md5(text_col), F.col(text_col)).alias("_text"),
                        text_col).filter(F.size(words(F.col(text_col))) > 0)
    reps = keyed.groupBy("_text").agg(F.first(text_col).alias("_body"))
    reps = reps.select("_text", words(F.col("_body")).alias("_w"))
    sets = materialize(reps.select("_text", shingle_hashes(F.col("_w"), shingle_words).alias("_sh")))
    banded = band_buckets(sets, "_text", "_sh", bands, rows)
    a = banded.alias("a")
    b = banded.alias("b")
    same_band = F.zip_with(F.col("a._bands"), F.col("b._bands"), lambda x, y: x == y)
    first_collision = ~F.exists(F.slice(same_band, 1, F.col("a._band")), lambda e: e)
    candidates = a.join(b, (F.col("a._band") == F.col("b._band")) & (F.col("a._bucket") == F.col("b._bucket"))
                        & (F.col("a._text") < F.col("b._text"))).filter(first_collision).select(
        F.col("a._text").alias("_ta"), F.col("b._text").alias("_tb"))
    verified = candidates.join(sets.withColumnRenamed("_text", "_ta").withColumnRenamed("_sh", "_sa"), "_ta").join(
        sets.withColumnRenamed("_text", "_tb").withColumnRenamed("_sh", "_sb"), "_tb"
    ).select("_ta", "_tb", jaccard(F.col("_sa"), F.col("_sb")).alias("jaccard")).filter(
        F.col("jaccard") >= min_jaccard
    )
    ids = keyed.select(id_col, "_text")
    across = verified.join(ids.withColumnRenamed("_text", "_ta").withColumnRenamed(id_col, "_ia"), "_ta").join(
        ids.withColumnRenamed("_text", "_tb").withColumnRenamed(id_col, "_ib"), "_tb"
    ).select(
        F.least("_ia", "_ib").alias(f"{id_col}_a"), F.greatest("_ia", "_ib").alias(f"{id_col}_b"), "jaccard"
    )
    same = ids.alias("x").join(ids.alias("y"), (F.col("x._text") == F.col("y._text"))
                               & (F.col(f"x.{id_col}") < F.col(f"y.{id_col}"))).select(
        F.col(f"x.{id_col}").alias(f"{id_col}_a"), F.col(f"y.{id_col}").alias(f"{id_col}_b"),
        F.lit(1.0).alias("jaccard"),
    )
    return across.unionByName(same)
