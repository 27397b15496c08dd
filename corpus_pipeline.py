"""Clean a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last one returns the encoded documents. Every stage's
result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.bpe import encode_and_decode
from cinetally.llm.decontamination import drop_contaminated
from cinetally.llm.line_dedup import dedup_lines
from cinetally.llm.ngram_join import ngram_components
from cinetally.llm.quality_rules import keep_good_texts
from cinetally.operators.lineage import materialize, with_row_key


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; those without a text are among them.

    Each row is judged by its own text, so ids may repeat or be missing.
    """
    return keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them, and count ``n_chars`` anew if there is such a column.

    Every row is a document of its own, whatever its id. A NULL text becomes an empty one.
    """
    names = {name: f"_{i}" for i, name in enumerate(docs.columns)}  # so that no column is taken for a count
    out = dedup_lines(docs.toDF(*names.values()), names["doc_id"], names["text"]).select(*names.values()).toDF(*names)
    if "n_chars" in names:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or without an id if none has one."""
    rows = with_row_key(docs, "_row")
    groups = ngram_components(rows.select("_row", "text"), id_col="_row").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark.

    Each row is judged by its own text, so ids may repeat or be missing, and rows without a text stay.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents with the tokenizer in ``$TOKENIZER_DIR``; return their token ids and decoded texts.

    One row per document, whatever its id; a NULL or empty text has no ids and an empty decoded text.
    """
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
