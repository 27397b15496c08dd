"""Find stretches of words that repeat periodically, by catching squares over dyadic blocks.

As soon as a block of 2**k words is complete, a catcher watches for it to come again: with
each word that is appended, the last 2**k words are compared with the block, for as long as
the distance is a period between 2**k and 2**(k+1). Each distance has one catcher, so a text of n
words takes n comparisons per level and log n levels. Two neighbouring blocks that come again
at the same distance hold a square; such squares are merged into one run, whose ends are
then found word by word.

A slice of texts is handled at once: the comparisons of one level, over all of its words, are
one numpy operation on hashes of 2**k words, which are joined from those of the level below.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.wordhash import Words, hash_words, mix, text_slices

# A run is at least this many words and this many periods long.
MIN_WORDS = 6
MIN_PERIODS = 4

RUNS = "array<struct<start: long, length: long, period: long>>"


def _squares(blocks: np.ndarray, place: np.ndarray, size: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word at which blocks of ``step`` words come again at one distance, two or more in a row.

    ``blocks`` holds the hash of the ``step`` words from each word on, ``place`` and ``size`` each
    word's place in its text and the number of words there.
    """
    at = np.arange(len(blocks))
    caught = np.zeros(len(place) + 2 * step, bool)  # with a margin of False on both sides
    inside = caught[step:-step]
    own = place[: len(blocks)]
    inside[: len(blocks)] = (blocks == blocks[np.maximum(at - own % step - step, 0)]) & (own >= step) & (own + step <= size[: len(blocks)])
    before, after = caught[: -2 * step], caught[2 * step :]
    first, last = np.flatnonzero(inside & after & ~before), np.flatnonzero(inside & before & ~after)
    # Blocks of one chain are ``step`` words apart, so chains with the same remainder follow each other.
    return first[np.lexsort((first, first % step))], last[np.lexsort((last, last % step))]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words of two stretches agree."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def find_runs(words: Words) -> list[tuple[int, int, int]]:
    """``start, end, period`` of all runs, as word numbers of the slice, ordered by start and period."""
    sizes = np.diff(words.first)
    size, start = np.repeat(sizes, sizes), np.repeat(words.first[:-1], sizes)
    place = np.arange(len(size)) - start
    hashes, blocks, step = words.hash, words.hash, 1
    found: dict[tuple[int, int], int] = {}
    period_at, end_at = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    while len(blocks) > step and MIN_PERIODS * step <= sizes.max():
        first, last = _squares(blocks, place, size, step)
        period = step + place[first] % step
        # A multiple of the period of a run gives the same stretch again.
        shorter = period_at[first - period]
        known = (shorter > 0) & (period % np.maximum(shorter, 1) == 0) & (end_at[first - period] >= last + step)
        for i, j, p in zip(first[~known].tolist(), last[~known].tolist(), period[~known].tolist()):
            low, high = int(start[i]), int(start[i] + size[i])
            left = _agreement(hashes[max(low + p, i - step) : i][::-1], hashes[max(low, i - step - p) : i - p][::-1])
            right = _agreement(hashes[j + step : min(high, j + 2 * step)], hashes[j + step - p : high - p])
            begin, end = i - p - left, j + step + right
            if end - begin >= max(MIN_WORDS, MIN_PERIODS * p) and (begin, end) not in found:
                found[begin, end] = p
                period_at[begin:end], end_at[begin:end] = p, end
        blocks = mix(blocks[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) + blocks[step:])
        step *= 2
    return sorted((begin, end, p) for (begin, end), p in found.items())


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words = hash_words(batch.column("text"))
        runs = np.array(find_runs(words) if len(words.hash) else [], np.int64).reshape(-1, 3)
        bounds = np.searchsorted(runs[:, 0], words.first)
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        gone = np.cumsum(change)[:-1] > 0
        texts = []
        for text, i, j in zip(batch.column("text").to_pylist(), words.first, words.first[1:]):
            own = (text or "").encode().split()
            texts.append(b" ".join([w for w, g in zip(own, gone[i:j].tolist()) if not g] if gone[i:j].any() else own).decode())
        starts = runs[:, 0] - words.first[np.searchsorted(words.first, runs[:, 0], "right") - 1]
        fields = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                            names=["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), fields), pa.array(texts, pa.string())],
            names=["id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, runs, collapsed``: each text's periodic runs, and the text with one period left of each.

    A run is a stretch of consecutive words in which words ``period`` apart are equal, with no
    smaller period, at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods long, which no
    neighbouring word extends. Runs are listed by start and period, with the number of their
    first word from 0. ``collapsed`` joins by one space the words that lie in no run after its first
    period. Words are runs of characters other than ASCII white space; NULL and empty
    texts have none. Each row is searched on its own, whatever its id. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(_search, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The number of runs of each text, its longest one (the first of equals), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    marked = found.withColumn("_longest", longest)
    return marked.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
