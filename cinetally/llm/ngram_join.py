"""Exact Jaccard self-join of texts on word n-grams, by T-occurrence search.

Two texts are linked when their sets of word n-grams overlap by at least a given
percentage. The work is dealt in four steps:

1. Texts with equal n-gram sets are collapsed to their smallest id, so copies are
   compared once however many there are.
2. MinHash bands decide which texts meet: texts that agree in a band share the
   group of the band's smallest id. With ``BANDS`` bands of ``ROWS`` values, a pair at
   the lowest similarity used here (0.8) meets nowhere with a probability under 1e-8.
3. Inside a group, each text is a query against inverted lists of n-grams. Reaching
   an overlap of T means to occur in T lists; the T - 1 longest lists are set apart,
   the short ones are merged to find candidates, and only those are probed in the
   long lists by binary search. The overlap found is exact, so each link is.
4. Links form components. Each pair of texts is decided once, in the first group that
   both are in, so every link is found and counted. Tasks return the counts and just
   enough links to connect their texts: the output never holds all pairs of a group.

A group too large for one task is split into blocks, and each pair of blocks is a
task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.components import connected_components
from cinetally.llm.membership import maybe_among
from cinetally.llm.wordhash import hash_words, mix, run_hashes, text_slices
from cinetally.operators.lineage import materialize

BANDS = 64
ROWS = 6
# Texts of a group that one task compares with each other, and the n-grams they may hold on average.
BLOCK = 4000
BLOCK_NGRAMS = 2_000_000

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = (_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = _SEEDS.astype(np.uint32)


def ngram_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words, A-Z taken as a-z.

    A text with fewer words has its whole word sequence as only member; one without
    words has none.
    """
    words = hash_words(texts, lower=True)
    runs = run_hashes(words.hash, length)
    sets = []
    for i, j in zip(words.first[:-1], words.first[1:]):
        if j - i >= length:
            sets.append(np.unique(runs[i : j - length + 1]))
        else:
            sets.append(run_hashes(words.hash[i:j], int(j - i)) if j > i else np.zeros(0, np.uint64))
    return sets


def band_keys(members: np.ndarray) -> np.ndarray:
    """The MinHash bands of a set of hashes, one 64-bit key each."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    small = (members >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(small), 1024):
        part = small[at : at + 1024, None] * _FACTORS
        np.minimum(low, (part ^ _SHIFTS).min(0), out=low)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + column)
    return keys


def _signatures(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), length)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([band_keys(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["id", "n_shingles", "digest", "bands"])

    return run


def _unpack_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            keys = np.frombuffer(b"".join(part.column("bands").to_pylist()), np.int64)
            ids = np.repeat(part.column("id").to_numpy(zero_copy_only=False), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], names=["band", "id"])


class _Groups:
    """Which texts of a task are known to be connected."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, i: int, j: int) -> None:
        a, b = self.of[i], self.of[j]
        self.of[self.of == max(a, b)] = min(a, b)


def _lists(keys: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inverted lists of keys 0..n-1: owners by key, ascending, with each list's start and end."""
    ends = np.cumsum(np.bincount(keys, minlength=n))
    return owner[np.argsort(keys, kind="stable")], np.concatenate([[0], ends[:-1]]).astype(int), ends


def linked(sets: list[np.ndarray], percent: int, copies: np.ndarray, met_before: list[np.ndarray],
           side: np.ndarray | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """``(links, partners)`` of texts whose overlap reaches ``percent``, by T-occurrence search.

    Every pair is decided, but only as many links are listed as connect all linked texts;
    ``partners`` holds how many texts each one is linked with, weighted by their ``copies``.
    Texts that share a number in ``met_before`` are left to another group, and with ``side``
    only texts of different sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    n, sizes, copies = len(order), np.array([len(sets[i]) for i in order]), copies[order]
    tokens, token_of = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    lists, starts, ends = _lists(token_of, np.repeat(np.arange(n), sizes), len(tokens))
    first = np.concatenate([[0], np.cumsum(sizes)])
    # Lists with an eighth of all texts or more are probed as bit maps, which take no more room than the lists.
    frequent = np.flatnonzero(8 * (ends - starts) >= n)
    row_of = np.full(len(tokens), -1)
    row_of[frequent] = np.arange(len(frequent))
    holds = np.zeros((len(frequent), n), np.uint8)
    for row, t in enumerate(frequent):
        holds[row, lists[starts[t] : ends[t]]] = 1
    earlier = [met_before[i] for i in order]
    numbers, number_of = np.unique(np.concatenate(earlier), return_inverse=True)
    met, met_starts, met_ends = _lists(number_of, np.repeat(np.arange(n), [len(e) for e in earlier]), len(numbers))
    at = np.concatenate([[0], np.cumsum([len(e) for e in earlier])])

    groups, found, partners = _Groups(n), [], np.zeros(n, np.int64)
    for x in range(1, n):
        fit = 100 * sizes[:x] >= percent * sizes[x]
        if side is not None:
            fit &= side[order[:x]] != side[order[x]]
        apart = np.zeros(n, bool)
        for g in number_of[at[x] : at[x + 1]]:
            apart[met[met_starts[g] : met_ends[g]]] = True
        fit &= ~apart[:x]
        if not fit.any():
            continue
        own = token_of[first[x] : first[x + 1]]
        least = -(-percent * sizes[x] // 100)  # T: no partner of this size or below can do with less
        own = own[np.argsort(ends[own] - starts[own], kind="stable")]
        short, long = own[: len(own) - least + 1], own[len(own) - least + 1 :]
        merged = np.bincount(np.concatenate([lists[starts[t] : ends[t]] for t in short]), minlength=n)[:x]
        near = np.flatnonzero(fit & (merged > 0))
        mapped = row_of[long] >= 0
        both = merged[near] + holds[np.ix_(row_of[long[mapped]], near)].sum(0, dtype=np.int64)
        long = long[~mapped]
        able = (100 + percent) * (both + len(long)) >= percent * (sizes[x] + sizes[near])
        near, both = near[able], both[able]
        if len(long):
            for k, y in enumerate(near):
                theirs = token_of[first[y] : first[y + 1]]  # ascending, as hashes are
                place = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
                both[k] += np.count_nonzero(theirs[place] == long)
        near = near[(100 + percent) * both >= percent * (sizes[x] + sizes[near])]
        partners[x] += copies[near].sum()
        partners[near] += copies[x]
        for y in near[np.unique(groups.of[near], return_index=True)[1]]:
            if groups.of[y] != groups.of[x]:
                groups.join(x, y)
                found.append((int(order[x]), int(order[y])))
    out = np.zeros(n, np.int64)
    out[order] = partners
    return found, out


def _search(percent: int):
    """Compare the texts of each group; rows arrive sorted by group.

    A row with ``b`` is a link, one without it tells how many links ``a`` has in the group.
    """

    def links_of(group: list[tuple], two_blocks: bool) -> pa.RecordBatch:
        ids, members, copies, before, block = zip(*group)
        found, partners = linked([np.frombuffer(m, np.uint64) for m in members], percent, np.array(copies),
                                 [np.array(b, np.int64) for b in before], np.array(block) if two_blocks else None)
        some = np.flatnonzero(partners)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i, _ in found] + [ids[i] for i in some], pa.int64()),
             pa.array([ids[j] for _, j in found] + [None] * len(some), pa.int64()),
             pa.array([0] * len(found) + partners[some].tolist(), pa.int64())], names=["a", "b", "links"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in batches:
            for g, i, j, *row in zip(*(batch.column(c).to_pylist() for c in (
                    "group", "low", "high", "id", "members", "copies", "before", "block"))):
                if (g, i, j) != key:
                    if len(group) > 1:
                        yield links_of(group, key[1] != key[2])
                    key, group = (g, i, j), []
                group.append(row)
        if len(group) > 1:
            yield links_of(group, key[1] != key[2])

    return run


def _members(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["id", "members"])

    return run


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                     percent: int = 80) -> DataFrame:
    """``<id_col>, n_shingles, component_id, n_links`` for every row of ``docs``.

    Texts are linked when ``100 * intersection >= percent * union`` of their word
    n-gram sets; ``component_id`` is the smallest id reachable by links and ``n_links`` the
    number of other rows that the row is linked with, copies included. NULL, empty and
    word-free texts have no n-grams and are linked with nothing. A repeated id keeps one row
    per input row and counts as one node, to which the links of all its texts belong. A row whose id is NULL is compared with
    nothing and has a NULL component. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(texts.mapInArrow(_signatures(length), "id long, n_shingles long, digest binary, bands binary"),
                         "signatures")
    known = signed.filter("id IS NOT NULL AND digest IS NOT NULL")
    same = materialize(known.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"),
                                                   F.max("n_shingles").alias("size")), "sets")
    alone = known.join(same.select(F.col("first").alias("id"), "digest"), ["id", "digest"])
    bands = alone.select("id", "bands").mapInArrow(_unpack_bands, "band long, id long")
    heads = bands.groupBy("band").agg(F.min("id").alias("group"), F.count("*").alias("n")).filter("n > 1")
    met = bands.join(heads.select("band", "group"), "band").groupBy("id").agg(F.collect_set("group").alias("groups"))
    nodes = same.groupBy(F.col("first").alias("id")).agg(F.sum("copies").alias("copies"), F.sum("size").alias("size"))
    met = materialize(met.join(nodes, "id"), "groups")
    dealt = met.withColumn("group", F.explode("groups"))
    # Only the few groups of several blocks are written, so that their texts can be dealt without gathering them.
    needed = F.greatest(F.ceil(F.count("*") / F.lit(BLOCK)), F.ceil(F.sum("size") / F.lit(BLOCK_NGRAMS))).cast("int")
    blocks = dealt.groupBy("group").agg(needed.alias("blocks")).filter("blocks > 1")
    dealt = dealt.join(materialize(blocks, "large-groups"), "group", "left").fillna(1, ["blocks"])
    dealt = dealt.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "group", "id", "copies", F.expr("filter(groups, g -> g < group)").alias("before"), "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    wanted = met.select("id")
    members = maybe_among(texts, "id", wanted).filter("maybe").join(wanted, "id", "left_semi").select("id", "text").mapInArrow(
        _members(length), "id long, members binary")
    rows = dealt.join(members, "id").repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    found = materialize(rows.select("group", "low", "high", "id", "members", "copies", "before", "block").mapInArrow(
        _search(percent), "a long, b long, links long"), "found")
    groups = connected_components(found, "a", "b")
    partners = found.filter("b IS NULL").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    of_set = same.join(groups, same["first"] == groups["node"], "left").join(partners, "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = signed.select("id", "n_shingles", "digest").join(of_set, "digest", "left")
    known_id = F.col("id").isNotNull()
    return out.select(F.col("id").alias(id_col), "n_shingles", F.when(known_id, F.coalesce("component", "id")).alias("component_id"),
                      F.coalesce(F.when(known_id, F.col("n_links")), F.lit(0)).alias("n_links"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 4-word shingles, similarity of at least 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return ngram_components(docs, length=4, percent=85)
