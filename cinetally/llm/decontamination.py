"""Find documents that contain benchmark items, also reworded ones, by latent semantic search.

Items and passages of documents are TF-IDF vectors over the items' terms, with document
frequencies counted over the whole corpus. A randomised singular value decomposition of the
items' vectors, computed in passes over the distributed items, gives the latent space in
which every passage of every document is compared with every item by cosine. Only pairs that
come close are looked at word by word: the longest common subsequence tells how much of the
item is there in order, and for reworded items the answer (the item's last words) must be there too.

The benchmark is a stated set of queries. It is held in blocks of at most ``BLOCK_ITEMS``
items, each searched against all documents, so what is broadcast is bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.wordhash import hash_words, text_slices
from cinetally.operators.lineage import materialize

BLOCK_ITEMS = 5_000
# Dimensions of the latent space, and extra ones for the random start.
RANK = 256
SPARE = 10
# Passages are PASSAGE words long and start every STEP words.
STEP = 8
PASSAGE = 4 * STEP
# A passage is looked at from this cosine on, if it also holds this share of the item's
# weight. The share is less for items that are longer than what a passage surely covers.
MIN_COSINE = 0.35
MIN_WEIGHT = 0.4
# An item is contained if so much of it is there in order, or less together with its answer.
MIN_OVERLAP = 0.7
MIN_REWORDED = 0.5
ANSWER_WORDS = 6
# Terms in more than this share of the documents say nothing about an item.
COMMON_TERM = 0.1


@dataclass
class Items:
    """A block of benchmark items and what the search needs to know about them."""

    ids: list[int]
    words: list[np.ndarray]
    terms: np.ndarray
    space: np.ndarray | None = None  # a latent vector per term, weight included
    vectors: np.ndarray | None = None  # a unit vector per item
    least: np.ndarray | None = None  # how far a passage must reach along it
    most: np.ndarray | None = None  # per term, the largest part of that reach that one word can give


def term_numbers(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Each word's number in the sorted ``terms``, -1 if it is none of them."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


def document_frequencies(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all texts each term occurs, and the number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for batch in text_slices(batches, "text"):
            words = hash_words(batch.column("text"), lower=True, plain=True)
            numbers = term_numbers(words.hash, shared.value)
            text = np.repeat(np.arange(len(batch)), np.diff(words.first))[numbers >= 0]
            pairs = np.unique(text * len(shared.value) + numbers[numbers >= 0])
            counts[:-1] += np.bincount(pairs % len(shared.value), minlength=len(shared.value))
            counts[-1] += len(batch)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["term", "n"])

    out = np.zeros(len(terms) + 1, np.int64)
    for row in texts.mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.term] = row.n  # at most one row per term of the block
    return out[:-1], int(out[-1])


def latent_space(items: DataFrame, terms: np.ndarray, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Orthonormal directions that hold most of the items' TF-IDF vectors (terms x rank).

    Randomised decomposition: random directions are multiplied by A'A, with the items A
    spread over tasks that each return one sum, and made orthonormal again.
    """
    def multiply(directions: np.ndarray) -> np.ndarray:
        shared = items.sparkSession.sparkContext.broadcast((terms, weights, directions))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, weights, directions = shared.value
            total = np.zeros_like(directions)
            for batch in text_slices(batches, "text"):
                words = hash_words(batch.column("text"), lower=True, plain=True)
                for i, j in zip(words.first, words.first[1:]):
                    own, counts = np.unique(term_numbers(words.hash[i:j], terms), return_counts=True)
                    counts, own = counts[own >= 0] * weights[own[own >= 0]], own[own >= 0]
                    total[own] += np.outer(counts, counts @ directions[own])
            yield pa.RecordBatch.from_pydict({"total": [total.astype(np.float32).tobytes()]})

        parts = items.mapInArrow(run, "total binary").toLocalIterator()
        return sum(np.frombuffer(p.total, np.float32).reshape(directions.shape).astype(float) for p in parts)

    start = np.random.default_rng(0).normal(size=(len(terms), min(rank + SPARE, len(terms))))
    for _ in range(3):
        start, sizes = np.linalg.qr(multiply(start))
    order = np.argsort(-np.abs(np.diag(sizes)))
    return start[:, order[:rank]]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    masks: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    row = every = (1 << len(a)) - 1
    for word in b.tolist():
        hit = row & masks.get(word, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & every
    return len(a) - row.bit_count()


def reach_bounds(space: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Per term, the largest share of any item's ``least`` reach that one word can give."""
    scaled = (vectors / np.where(least > 0, least, np.inf)[:, None]).T.astype(np.float32)
    return np.concatenate([(space[i : i + 1000] @ scaled).max(1).clip(0) for i in range(0, len(space), 1000)])


def _passages(step: np.ndarray, terms: np.ndarray, items: Items, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """The passages that may reach an item, by starting step, and their latent vectors.

    ``step`` and ``terms`` describe the words that are terms, in order. A passage whose
    words' largest shares add up to less than 1 reaches no item, so no vector is needed.
    """
    parts = range(PASSAGE // STEP)
    bound = np.bincount(step, items.most[terms], starts + len(parts) - 1)
    at = np.flatnonzero(sum(bound[k : starts + k] for k in parts) >= 0.999)
    needed = np.zeros(len(bound), bool)
    for k in parts:
        needed[at + k] = True
    slot = np.cumsum(needed) - 1
    inside = needed[step]
    step, terms = step[inside], terms[inside]
    steps = np.zeros((int(needed.sum()), items.space.shape[1]), np.float32)
    if len(step):
        first = np.flatnonzero(np.diff(step, prepend=-1))
        steps[slot[step[first]]] = np.add.reduceat(items.space[terms], first)
    return at, sum(steps[slot[at + k]] for k in parts)


def _matches(texts: pa.Array, items: Items) -> dict[tuple[int, int], tuple[float, bool, float]]:
    """``overlap, answer, cosine`` of each text (by position) and item (by position) that it contains."""
    words = hash_words(texts, lower=True, plain=True)
    numbers = term_numbers(words.hash, items.terms)
    useful = np.flatnonzero((numbers >= 0) & items.space.any(1)[numbers])
    best: dict[tuple[int, int], tuple] = {}
    if not len(useful):
        return best
    at, passages = _passages(useful // STEP, numbers[useful], items, len(words.hash) // STEP + 1)
    length = np.maximum(np.linalg.norm(passages, axis=1), 1e-9)
    for low in range(0, len(at), 4096):
        some = at[low : low + 4096]
        reach = passages[low : low + 4096] @ items.vectors.T
        cosine = reach / length[low : low + 4096, None]
        for p, i in zip(*np.nonzero((cosine >= MIN_COSINE) & (reach >= items.least))):
            for text in _texts_at(words.first, int(some[p]) * STEP):
                found = _overlap(words, text, int(some[p]) * STEP, items.words[i])
                key = (text, int(i))
                if found and found[0] > best.get(key, (0,))[0]:
                    best[key] = (*found, float(cosine[p, i]))
    return best


def _search(shared):
    """A row per text and item that it contains."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(**shared.value)
        for batch in text_slices(batches, "text"):
            best = _matches(batch.column("text"), items)
            if best:
                ids = batch.column("id").take(pa.array([text for text, _ in best]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([items.ids[i] for _, i in best], pa.int64()), *map(pa.array, zip(*best.values()))],
                    names=["id", "item_id", "overlap", "answer", "cosine"])

    return run


def _without(shared, text_col: str):
    """The rows whose text contains no item, as they are."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(**shared.value)
        for batch in text_slices(batches, text_col):
            clean = np.ones(len(batch), bool)
            clean[[text for text, _ in _matches(batch.column(text_col), items)]] = False
            yield batch.filter(pa.array(clean))

    return run


def _texts_at(first: np.ndarray, start: int) -> range:
    """The texts that a passage starting at this word touches."""
    return range(int(np.searchsorted(first, start, "right")) - 1,
                 min(int(np.searchsorted(first, start + PASSAGE, "left")), len(first) - 1))


def _overlap(words, text: int, start: int, item: np.ndarray) -> tuple[float, bool] | None:
    """How much of the item lies around the passage, and whether its answer does; None if too little."""
    low = max(int(words.first[text]), start - len(item))
    region = words.hash[low : min(int(words.first[text + 1]), start + PASSAGE + len(item))]
    share = common_subsequence(item, region) / len(item)
    if share < MIN_REWORDED:
        return None
    end = item[-ANSWER_WORDS:]
    answer = len(region) >= len(end) and bool((np.lib.stride_tricks.sliding_window_view(region, len(end)) == end).all(1).any())
    return (share, answer) if share >= MIN_OVERLAP or answer else None


def item_blocks(texts: DataFrame, benchmark: DataFrame, item_col: str) -> Iterator[Items]:
    """The benchmark in blocks of about ``BLOCK_ITEMS`` items, each with its latent space; ``texts`` has a column ``text``."""
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), "text").dropna(subset=["text"])
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block_of = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    for block in range(blocks):
        chosen = items.filter(block_of == block)
        rows = [(r.id, r.text) for r in chosen.toLocalIterator()]  # about BLOCK_ITEMS items
        words = hash_words(pa.array([t for _, t in rows], pa.string()), lower=True, plain=True)
        kept = [(i, words.hash[a:b]) for (i, _), a, b in zip(rows, words.first, words.first[1:]) if b > a]
        if not kept:
            continue
        data = Items([i for i, _ in kept], [w for _, w in kept], np.unique(words.hash))
        counts, n = document_frequencies(texts, data.terms)
        # Where all terms of an item are common, they have to do.
        weights = np.log((n + 1) / (counts + 1)) + 0.01
        rare = np.where(counts > COMMON_TERM * n, 0.0, weights)
        spoken = [rare[term_numbers(w, data.terms)].any() for w in data.words]
        weights = rare if all(spoken) else weights
        directions = latent_space(chosen, data.terms, weights)
        data.space = (weights[:, None] * directions).astype(np.float32)
        vectors = np.stack([data.space[term_numbers(w, data.terms)].sum(0) for w in data.words])
        lengths = np.linalg.norm(vectors, axis=1)
        data.vectors = vectors / np.maximum(lengths, 1e-9)[:, None]
        data.least = lengths * MIN_WEIGHT * np.minimum(1, (PASSAGE - STEP) / np.array([len(w) for w in data.words]))
        data.most = reach_bounds(data.space, data.vectors, data.least)
        yield data


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """``<id_col>, item_id, overlap, answer, cosine``: a row per document and item that it contains.

    Words are compared with A-Z lower-cased and without punctuation. ``overlap`` is the share of
    the item's words found in order, ``answer`` tells whether its last words follow each other
    there. Documents and items without words match nothing, and without items there are no
    rows. Repeated documents and items are reported each. Rows whose document or item id
    is NULL are reported with it. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, overlap double, answer boolean, cosine double"
    share = docs.sparkSession.sparkContext.broadcast
    results = [docs.sparkSession.createDataFrame([], schema)]
    results += [texts.mapInArrow(_search(share(vars(items))), schema) for items in item_blocks(texts, benchmark, item_col)]
    found = materialize(reduce(DataFrame.unionByName, results), "contaminated")
    return found.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` in which ``contaminated`` finds no item, with all their columns.

    Each row is judged by its own text, so ids may repeat or be missing. Texts that are NULL or
    empty stay, and so does every row if there are no items.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    for items in item_blocks(texts, benchmark, item_col):
        docs = docs.mapInArrow(_without(docs.sparkSession.sparkContext.broadcast(vars(items)), text_col), docs.schema)
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
