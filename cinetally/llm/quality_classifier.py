"""Judge documents by their text and by the sites they come from.

A logistic regression on labelled documents gives each document a probability of being
good. Sites add what their other documents say: for each host, and for each path below it,
the documents' probabilities are summed, less the document's own, and the site's posterior mean
lies between this mean and that of the level above. How far sparse sites are drawn upwards is estimated from
how much sites differ (empirical Bayes), so one odd document does not condemn its site.
Document and site evidence are then combined as odds.

Site sums are grouped aggregates, reduced in each task, so a host with a third of all
documents is a few rows after the first stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.wordhash import hash_words, run_hashes, text_slices
from cinetally.operators.lineage import materialize

FEATURES = ["length", "word_length", "capitals", "digits", "symbols", "marks", "repeated"]
# A site's prior weighs as much as this many documents at least and at most.
PRIOR_WEIGHT = (1.0, 1000.0)

_CLASSES = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "symbols": b"#*$%&|<>",
    "marks": b"!?\"'(),-./:;@[]^_`{}~+=\\",
}


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = np.zeros((len(_CLASSES), 256), bool)
    for row, members in zip(tables, _CLASSES.values()):
        row[list(members)] = True
    for batch in text_slices(batches, "text"):
        words = hash_words(batch.column("text"), lower=True)
        n = np.diff(words.first)
        sizes = np.append(0, np.cumsum(words.end - words.begin))[words.first]
        chars = np.maximum(np.diff(sizes), 1)
        # A text's bytes end where its last word ends; what lies between texts is white space.
        edges = np.append(words.begin, len(words.data))[words.first]
        shares = [np.diff(np.append(0, np.cumsum(table[words.data]))[edges]) / chars for table in tables]
        runs = run_hashes(words.hash, 3)
        repeated = [1 - len(np.unique(runs[i : j - 2])) / (j - i - 2) if j - i > 2 else 0.0
                    for i, j in zip(words.first, words.first[1:])]
        columns = [np.log1p(n), chars / np.maximum(n, 1), *shares, np.array(repeated)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "text"),
                                          *(pa.array(c.astype(np.float64)) for c in columns)],
                                         names=[c for c in batch.schema.names if c != "text"] + FEATURES)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(0.999)), F.lit(0.001))
    return F.log(p / (1 - p))


def site_sums(scored: DataFrame, levels: list[str]) -> tuple[DataFrame, list[float]]:
    """``levels, sums``, and how many documents each level's prior weighs.

    ``sums`` holds ``n`` and ``good``, the sum of ``p``, over all documents and then for the site
    at each level.
    """
    sites = materialize(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("p").alias("good")), "sites")
    total, good = sites.agg(F.sum("n"), F.sum("good")).first()
    mean = good / total if total else 0.5
    pair = lambda n, good: F.struct(n.cast("double").alias("n"), good.cast("double").alias("good"))
    sums, joined, weights = sites.select(*levels, F.array(pair(F.lit(total or 0), F.lit(good or 0.0))).alias("sums")), [], []
    for level in levels:
        joined.append(level)
        own = sites.groupBy(*joined).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        # Variance between sites, less what chance alone would cause.
        spread, chance = own.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2) / F.sum("n"),
                                 F.count("*") * mean * (1 - mean) / F.sum("n")).first()
        between = max((spread or 0) - (chance or 0), 1e-9)
        weights.append(min(max(mean * (1 - mean) / between - 1, PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1]))
        keys = [F.col(f"a.{c}").eqNullSafe(F.col(f"o.{c}")) for c in joined]
        sums = sums.alias("a").join(own.alias("o"), keys).select(
            *[F.col(f"a.{c}") for c in levels], F.concat("sums", F.array(pair(F.col("n"), F.col("good")))).alias("sums"))
    return sums, weights


def site_posteriors(weights: list[float]) -> tuple[Column, Column]:
    """The mean of ``p`` over all other documents, and the posterior mean of the document's site without it.

    Each level is shrunk towards the one above, the first towards the mean of all.
    """
    def others(level: int) -> tuple[Column, Column]:
        sums = F.get("sums", F.lit(level))
        return sums["n"] - 1, F.greatest(sums["good"] - F.col("p"), F.lit(0.0))

    n, good = others(0)
    mean = site = F.when(n > 0, F.try_divide(good, n)).otherwise(0.5)
    for level, weight in enumerate(weights, 1):
        n, good = others(level)
        site = (good + weight * site) / (n + weight)
    return mean, site


def classify_quality(docs: DataFrame, labels: DataFrame, levels: list[str], id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality") -> DataFrame:
    """``<id_col>, levels, p_text, p_site, p_good, kept`` per row of ``docs``.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad, NULL ignored); all labelled
    rows are used. ``levels`` names the columns of the site from host to path; a NULL site
    is a site of its own. ``kept`` is true from a combined probability of one half. NULL and
    empty texts are judged by having no words. Without labels of both kinds, every text
    has a probability of one half and is kept. Repeated rows are judged alike and count twice
    for their site. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), *levels, F.col(text_col).alias("text"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    features = materialize(texts.mapInArrow(_features, ", ".join(kinds + [f"{f} double" for f in FEATURES])), "features")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    rows = materialize(features.join(known.dropDuplicates(["id"]), "id"), "labelled")
    if rows.select("label").distinct().count() == 2:
        model = LogisticRegression(maxIter=50, regParam=1e-3).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        p = vector_to_array("probability")[1]
        scored = model.transform(vectors).select("id", *levels, p.alias("p"))
    else:
        scored = features.select("id", *levels, F.lit(0.5).alias("p"))
    scored = materialize(scored, "scored")
    sites, weights = site_sums(scored, levels)
    mean, site = site_posteriors(weights)
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in levels]
    joined = scored.alias("d").join(sites.alias("s"), same).select("id", *[F.col(f"d.{c}") for c in levels], "p", mean.alias("mean"), site.alias("site"))
    odds = _log_odds(F.col("p")) + _log_odds(F.col("site")) - _log_odds(F.col("mean"))
    return joined.select(F.col("id").alias(id_col), *levels, F.col("p").alias("p_text"), F.col("site").alias("p_site"),
                         (1 / (1 + F.exp(-odds))).alias("p_good")).withColumn("kept", F.col("p_good") >= 0.5)


def document_quality_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all documents, with their source as host and its languages as the paths below it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return classify_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ["source", "lang"])
