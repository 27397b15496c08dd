"""Drop lines that many documents share, keeping them in one document.

Lines are exploded in a normalised form and hashed; documents are counted per hash,
with a partial count in each task, so a line found in a third of all documents is a
few rows after it. Lines over the limit are joined back by hash, where adaptive
execution splits such a line's rows, and documents are put together again by position.
Each row has a key of its own for this, so ids may repeat or be missing.
Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.text import SPACE, lower_ascii
from cinetally.operators.lineage import materialize, with_row_key

# Lines shorter than this many characters are never dropped.
MIN_LENGTH = 20
# A line in at least this many documents stays in one of them only.
MIN_DOCUMENTS = 3


def _hash(key: Column) -> list[Column]:
    """Two 64-bit hashes with different seeds: 128 bits tell any number of lines apart."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def common_lines(docs: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    """``h1, h2, keeper``: hashed lines found in enough documents, and the row with the largest id that holds each.

    ``docs`` has the columns ``row``, ``id`` and ``lines``, the line keys of a document in order.
    """
    once = docs.select("row", "id", F.explode(F.array_distinct("lines")).alias("key")).filter(
        F.char_length("key") >= min_length)
    return once.groupBy(*_hash(F.col("key"))).agg(F.count("*").alias("n"), F.max(F.struct("id", "row")).alias("last")).filter(
        F.col("n") >= min_documents).select("h1", "h2", F.col("last.row").alias("keeper"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with shared lines taken out of ``text_col``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at both ends, A-Z lower-cased. Keys of
    at least ``min_length`` characters in at least ``min_documents`` documents lose all
    their lines except in the document with the largest id. Lines are split at ``\\n``
    only. NULL and empty texts are one empty line, so a NULL text becomes an empty one.
    Every row is a document of its own, also if its id is repeated or NULL: of rows that
    share the largest id one keeps the line, and a row with a NULL id only if no other
    document has the line. All rows stay. Other columns stay as they are.
    Existing columns ``n_lines`` and ``n_dropped`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = with_row_key(docs.drop("n_lines", "n_dropped"), "_row")
    keyed = docs.select(F.col("_row").alias("row"), F.col(id_col).alias("id"), F.split(lower_ascii(text), "\n").alias("raw"))
    keyed = keyed.select("row", "id", F.transform("raw", lambda line: F.btrim(line, F.lit(SPACE))).alias("lines"))
    # Written first, so that its size is known and a line in very many documents can be split between tasks.
    common = materialize(common_lines(keyed, min_length, min_documents), "common-lines")
    placed = keyed.select("row", F.posexplode("lines").alias("at", "key")).filter(F.char_length("key") >= min_length)
    placed = placed.select("row", "at", *_hash(F.col("key")))
    dropped = placed.join(common, ["h1", "h2"]).filter("row != keeper")
    dropped = dropped.groupBy(F.col("row").alias("_row")).agg(F.array_sort(F.collect_set("at")).alias("_dropped"))
    marked = docs.join(dropped, "_row", "left").drop("_row")
    split = marked.withColumn("_lines", F.split(text, "\n")).withColumn("n_lines", F.size("_lines").cast("long"))
    split = split.withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
    # What stays lies between the dropped places: a slice for each gap, so long texts take linear time.
    edges = F.concat(F.array(F.lit(-1)), F.col("_dropped"), F.array(F.size("_lines")))
    split = split.withColumn("_edges", F.when(F.col("n_dropped") > 0, edges))
    gaps = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("_edges") - 1),
        lambda i: F.slice("_lines", F.get("_edges", i - 1) + 2, F.get("_edges", i) - F.get("_edges", i - 1) - 1)))
    kept = F.when(F.col("n_dropped") > 0, F.array_join(gaps, "\n")).otherwise(text)
    return split.withColumn(text_col, kept).drop("_dropped", "_lines", "_edges")


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their shared lines, as counts and a digest of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
