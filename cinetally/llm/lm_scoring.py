"""Score texts by cross-entropy difference between two n-gram language models.

One model is trained on target texts, the other on the whole corpus as background. A text
that the target model predicts better than the background model resembles the target. Both
models have the same form and share one vocabulary. Every word and every pair of neighbouring
words is counted exactly, so the tables of counts grow with the corpus; words and pairs are
told apart by 63-bit hashes.

No task holds a whole table. Texts are dealt into blocks by hash. A block counts its own words and
pairs first, so a common one is one entry however often it occurs, and sends each range of
hashes to the task that adds up that range. The totals come back in the order of the
block's hashes and are all that the block needs to score its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.membership import maybe_among
from cinetally.llm.wordhash import hash_words, mix, text_slices

# Bytes of text in a block; there are as many ranges of hashes as blocks.
BLOCK_BYTES = 8_000_000
# Weight of the word model in the pair model, in counts, and share of a uniform model in the word model.
PAIR_PRIOR = 8.0
UNIFORM = 0.1


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all lowest bytes first, as small numbers then leave long runs of zeros."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8)
    return planes.reshape(8, size // 8).T.copy().view(np.uint64).ravel()


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words (even) followed by those of their pairs with the word before (odd), and where each text starts."""
    words = hash_words(texts, lower=True)
    before = np.append(np.uint64(1), words.hash[:-1])[: len(words.hash)]
    pairs = mix(before * np.uint64(0x9FB21C651E98DF25) + words.hash)
    return np.concatenate([words.hash & ~np.uint64(1), pairs | np.uint64(1)]), words.first


def _inner(first: np.ndarray) -> np.ndarray:
    """Whether each word has a word before it in its text."""
    inner = np.ones(first[-1], bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    return inner


def _count(texts: pa.Array, block: int | None, ranges: int) -> pa.RecordBatch:
    """Count the keys of some texts: one row for each range, also for an empty one."""
    keys, first = _keys(texts)
    keys, counts = np.unique(keys[np.append(np.ones(first[-1], bool), _inner(first))], return_counts=True)
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
    spans = [slice(i, j) for i, j in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(ranges), pa.int32()), pa.array([block] * ranges, pa.int64()),
         pa.array([_pack(np.diff(keys[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
         pa.array([_pack(counts[s]) for s in spans], pa.binary())], names=["part", "block", "keys", "counts"])


def _total(rows: pa.Table) -> pa.Table:
    """Add up one range: how often the keys of each block occur in the background and in the target, whose rows have no block."""
    blocks = rows.column("block").to_pylist()
    keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in rows.column("keys").to_pylist()]
    counts = np.concatenate([_unpack(c) for c in rows.column("counts").to_pylist()]).astype(np.float64)
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    background = np.repeat([b is not None for b in blocks], [len(k) for k in keys])
    models = [np.bincount(place[of], counts[of], len(known)) for of in (background, ~background)]
    words = known & np.uint64(1) == 0
    sizes = [float(np.count_nonzero(words)), *(float(m[words].sum()) for m in models)]
    ends = np.cumsum([len(k) for k in keys])
    wanted = [(b, place[end - len(k) : end]) for b, k, end in zip(blocks, keys, ends) if b is not None]
    return pa.table({"block": pa.array([b for b, _ in wanted], pa.int64()),
                     "part": pa.array(rows.column("part").to_pylist()[: 1] * len(wanted), pa.int32()),
                     "background": pa.array([_pack(models[0][at]) for _, at in wanted], pa.binary()),
                     "target": pa.array([_pack(models[1][at]) for _, at in wanted], pa.binary()),
                     "sizes": pa.array([sizes] * len(wanted), pa.list_(pa.float64()))})


def _losses(counts: np.ndarray, size: float, vocabulary: float, word: np.ndarray, pair: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """Negative log probability of each word after the word before it; the first word has only the word model."""
    likely = (counts[word] / max(1.0, size) + UNIFORM / vocabulary) / (1 + UNIFORM)
    seen = np.where(inner, counts[np.roll(word, 1)], 0)
    together = np.where(inner, counts[pair], 0)
    return -np.log((together + PAIR_PRIOR * likely) / (seen + PAIR_PRIOR))


def _score(block: pa.Table, totals: pa.Table) -> pa.Table:
    """Score the texts of one block with the totals of all ranges."""
    totals = totals.sort_by("part")
    vocabulary, *sizes = np.sum(totals.column("sizes").to_pylist(), axis=0)
    background, target = (np.concatenate([_unpack(x) for x in totals.column(c).to_pylist()]).astype(np.float64)
                          for c in ("background", "target"))
    if sizes[1]:
        background *= sizes[1] / max(1.0, sizes[0])
    else:
        target, sizes[1] = background, sizes[0]
    keys, first = _keys(block.column("text"))
    inner, n = _inner(first), np.diff(first)
    counted = np.append(np.ones(len(inner), bool), inner)
    place = np.zeros(len(keys), np.int64)
    place[counted] = np.unique(keys[counted], return_inverse=True)[1]
    means = []
    for counts in (target, background):
        losses = _losses(counts, sizes[1], max(1.0, vocabulary), place[: len(inner)], place[len(inner) :], inner)
        total = np.append(0, np.cumsum(losses))[first]
        means.append(pa.array(np.diff(total) / np.maximum(n, 1), mask=n == 0))
    return pa.table([block.column("id"), pa.array(n.astype(np.int64)), *means], names=["id", "n_words", "target_loss", "background_loss"])


def score_texts(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_words, target_loss, background_loss, score`` per row of ``docs``.

    Losses are mean negative log probabilities per word; ``score`` is the target loss minus the
    background loss, so texts like those of ``target`` score low. The background model is
    trained on all of ``docs`` and scaled to the size of the target, so both are smoothed
    alike. Without any target words every score is 0. NULL and empty texts have no words and
    NULL losses. Repeated rows count as often as they occur. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    size += size * target.count() // max(1, rows)
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES + 1)
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n)))

    def count_block(block: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_count(block.column("text"), block.column("block")[0].as_py(), n)])

    def count_target(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            yield _count(batch.column("text"), None, n)

    # Both uses of the blocks read the same shuffled texts.
    schema = "part int, block long, keys binary, counts binary"
    parts = blocks.groupBy("block").applyInArrow(count_block, schema).unionByName(
        target.select(F.col(text_col).alias("text")).mapInArrow(count_target, schema))
    totals = parts.groupBy("part").applyInArrow(
        _total, "block long, part int, background binary, target binary, sizes array<double>")
    kind = docs.schema[id_col].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score, f"id {kind}, n_words long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss")).withColumnRenamed("id", id_col)


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents against those labelled as good and not toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1 AND toxic = 0").select("doc_id")
    target = maybe_among(docs, "doc_id", good).filter("maybe").join(good, "doc_id", "left_semi")
    return score_texts(docs, target)
