"""Remove passages that occur more than once, found through difference-cover anchors.

A passage is a window of consecutive words. Hashing every window of every text would
move the whole corpus several times over, so only anchors are hashed first: short runs of
words that start at the places of a difference cover modulo its period. Whatever places two
equal windows start at, some anchor lies at the same offset in both, so every repeated
window holds an anchor that occurs twice. Anchors that do are extended: the windows around
them, and only those, are hashed as a whole and counted.

Equal hashes are found by sorting, not by pairing, so a passage in a third of all texts
costs one row per occurrence. Of equal hashes in one slice of text only one row is dealt
by hash; the others are known to be repeated and are dealt evenly.

A hash of id and text stands for a row. Rows that are equal in both share it, which does no
harm: they hold the same repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.membership import maybe_among
from cinetally.llm.wordhash import Words, hash_words, mix, run_hashes, text_slices
from cinetally.operators.lineage import materialize

# Every difference modulo 21 is one of two of these places.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)

_ROWS = "key long, info long, id long"


def _rows(keys: np.ndarray, checks: np.ndarray, places: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    """Rows to compare: 32 further hash bits, the place in the text and whether it is known to be repeated."""
    order = np.lexsort((checks, keys))
    k, c = keys[order], checks[order]
    same = (k[1:] == k[:-1]) & (c[1:] == c[:-1])
    later, known = np.append(False, same), np.append(False, same) | np.append(same, False)
    spread = np.where(later, mix(k + np.arange(len(k), dtype=np.uint64)), k)
    info = (c.astype(np.uint64) << np.uint64(32)) | (places[order].astype(np.uint64) << np.uint64(1)) | known
    return pa.RecordBatch.from_arrays([pa.array(spread.view(np.int64)), pa.array(info.view(np.int64)), ids.take(pa.array(order))],
                                      names=["key", "info", "id"])


def _places(words: Words) -> np.ndarray:
    """The position of each word in its own text."""
    return np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))


def _anchors(window: int):
    length = window - PERIOD + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = hash_words(batch.column("text"))
            runs, places = run_hashes(words.hash, length), _places(words)
            text = np.repeat(np.arange(len(batch)), np.diff(words.first))
            at = np.flatnonzero(np.isin(places % PERIOD, COVER) & (np.arange(len(places)) + length <= words.first[text + 1]))
            yield _rows(runs[at], np.zeros(len(at), np.uint32), places[at], batch.column("id").take(pa.array(text[at])))

    return run


def _candidates(words: Words, anchors: list, window: int) -> np.ndarray:
    """Where the windows start that hold a repeated anchor, as word numbers of the slice."""
    change = np.zeros(len(words.hash) + 1, np.int64)
    for i, places in enumerate(anchors):
        low, high = words.first[i], words.first[i + 1] - window
        if places is None or high < low:
            continue
        at = low + np.asarray(places)
        start, stop = np.maximum(at - PERIOD + 1, low), np.minimum(at, high) + 1
        fits = start < stop
        np.add.at(change, start[fits], 1)
        np.add.at(change, stop[fits], -1)
    return np.flatnonzero(np.cumsum(change))


def _windows(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = hash_words(batch.column("text"))
            at = _candidates(words, batch.column("anchors").to_pylist(), window)
            runs = run_hashes(words.hash, window)
            other = run_hashes(mix(words.hash + np.uint64(1)), window) >> np.uint64(32)
            text = np.searchsorted(words.first, at, "right") - 1
            yield _rows(runs[at], other[at].astype(np.uint32), at - words.first[text], batch.column("id").take(pa.array(text)))

    return run


def _compare(repeated: bool):
    """Of rows sorted by hash, return ``id, at`` of those that have an equal, or of those that have none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, whose next neighbour is still to come
        for batch in batches:
            k, i, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "info", "id"))
            if not len(k):
                continue
            before = False
            if held is not None:
                k, i, ids = (np.append(h, x) for h, x in zip(held[:3], (k, i, ids)))
                before = held[3]
            same = (k[1:] == k[:-1]) & (i[1:] >> 32 == i[:-1] >> 32)
            twice = np.append(before, same) | np.append(same, False) | (i & 1 == 1)
            held = k[-1:], i[-1:], ids[-1:], bool(twice[-1])
            yield _found(ids[:-1], i[:-1], twice[:-1] == repeated)
        if held is not None:
            yield _found(held[2], held[1], np.array([held[3] == repeated]))

    return run


def _found(ids: np.ndarray, info: np.ndarray, wanted: np.ndarray) -> pa.RecordBatch:
    places = (info[wanted] & 0xFFFFFFFF) >> 1
    return pa.RecordBatch.from_arrays([pa.array(ids[wanted]), pa.array(places.astype(np.int32))], names=["id", "at"])


def _by_text(rows: DataFrame, repeated: bool, name: str) -> DataFrame:
    """``id`` and the sorted places of its repeated (or single) rows."""
    sorted_rows = rows.repartition("key").sortWithinPartitions("key", "info")
    found = sorted_rows.mapInArrow(_compare(repeated), "id long, at int")
    return found.groupBy("id").agg(F.array_sort(F.collect_set("at")).alias(name))


def _kept(window: int):
    """Put the texts together without the words of repeated windows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = hash_words(batch.column("text"))
            change = np.zeros(len(words.hash) + 1, np.int64)
            repeated = np.zeros(len(words.hash) + 1, bool)
            repeated[_candidates(words, batch.column("anchors").to_pylist(), window)] = True
            for first, places in zip(words.first, batch.column("single").to_pylist()):
                if places:
                    repeated[first + np.asarray(places)] = False
            at = np.flatnonzero(repeated)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed = np.append(0, np.cumsum(gone))[words.first]
            texts = []
            for text, i, j, n in zip(batch.column("text").to_pylist(), words.first, words.first[1:], np.diff(removed)):
                own = (text or "").encode().split()
                texts.append(b" ".join([w for w, g in zip(own, gone[i:j].tolist()) if not g] if n else own).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), pa.array(np.diff(words.first).astype(np.int64)), pa.array(np.diff(removed).astype(np.int64)),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]), pa.array(texts)],
                names=["own", "n_words", "n_removed", "kept_sha256", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """``<id_col>, n_words, n_removed, kept_sha256, kept``: each text without its repeated passages.

    Every word goes that lies in a window of ``window`` words (at least ``PERIOD``) whose
    word sequence also starts anywhere else in ``docs``, the same text included; windows are
    judged on the input. ``kept`` joins the other words by one space. NULL and empty texts
    have no words. Each row loses its own repeated passages, also if its id is repeated or
    NULL. Other columns are not read.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    texts = docs.select(F.col(id_col).cast("long").alias("own"), F.xxhash64(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    shared = materialize(_by_text(texts.select("id", "text").mapInArrow(_anchors(window), _ROWS), True, "anchors"), "anchors")
    marked = maybe_among(texts, "id", shared.select("id"))
    touched = marked.filter("maybe").drop("maybe").join(shared, "id", "left")
    single = _by_text(touched.filter("anchors IS NOT NULL").mapInArrow(_windows(window), _ROWS), False, "single")
    touched = touched.join(single, "id", "left")
    alone = marked.filter("NOT maybe").select(
        "own", "id", "text", F.lit(None).cast("array<int>").alias("anchors"), F.lit(None).cast("array<int>").alias("single"))
    schema = "own long, n_words long, n_removed long, kept_sha256 string, kept string"
    out = touched.mapInArrow(_kept(window), schema).unionByName(alone.mapInArrow(_kept(window), schema))
    return out.withColumnRenamed("own", id_col)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 35 words that occur more than once."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs, window=35).drop("kept")
