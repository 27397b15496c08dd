"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each.

Rows are the leaves of a hash tree per group, in ascending id order, and the groups' roots are
the leaves of a tree over all groups. Whoever holds the root can check any row by itself:
its digest, hashed with the digests of its proof, must give the root.

A leaf's place is found without sorting the leaves. Ids are kept as bitmaps of 64 ids, of
which only those that hold an id exist; partial bitmaps are merged by OR in each task and
between tasks. A directory of running bit counts over the bitmaps then tells each id its
rank: the ids in earlier bitmaps, and the bits below its own. By place, digests are dealt into
slot arrays of ``2 ** LEVELS`` leaves. A task reduces such an array by ``LEVELS`` levels at
once, and its root takes a slot in the next round, so a few rounds build trees of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators.lineage import materialize, small_side
from cinetally.operators.ordered import with_running_sum

# Levels that one task reduces at once.
LEVELS = 10
SLOTS = 2**LEVELS

PROOFS = "tree string, id long, root string, proof array<string>"


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over each column's UTF-8 length, a colon and its value; ``-`` stands for NULL."""
    def part(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(F.col(c)) for c in columns]), 256)


def _tree(group_col: str) -> Column:
    """Names the tree of a group; the one of NULL comes first, the others in the order of their bytes."""
    return F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))


def with_places(leaves: DataFrame) -> DataFrame:
    """Add ``place``, each id's rank from 0 in its ``tree``, and ``size``, the number of ids there. Ids are unique per tree."""
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(F.lit(63)).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    bitmaps = leaves.groupBy("tree", word.alias("word")).agg(bits).withColumn("n", F.bit_count("bits").cast("long"))
    directory = materialize(with_running_sum(bitmaps, ["tree", "word"], "n", "before"), "bitmap-directory")
    trees = materialize(directory.groupBy("tree").agg(F.min("before").alias("start"), F.sum("n").alias("size")), "trees")
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    ranked = leaves.withColumn("word", word).join(directory, ["tree", "word"]).join(small_side(trees, trees.count()), "tree")
    place = F.col("before") - F.col("start") + F.bit_count(F.col("bits").bitwiseAND(below))
    return ranked.select("tree", "id", "digest", place.alias("place"), "size")


def _reduce(digests: list[str], whole: bool) -> list[list[str]]:
    """All levels above the digests: up to the root of a whole tree, else ``LEVELS`` of them."""
    levels = [digests]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + 2]).encode()).hexdigest() for i in range(0, len(last), 2)])
    return levels


def _arrays(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[str], bool]]:
    """Of each block: its row, the ids and digests by slot, and whether it is a whole tree."""
    for row, (slots, size) in enumerate(zip(batch.column("slots"), batch.column("size").to_pylist())):
        entries = slots.values
        slot = entries.field("slot").to_numpy()
        by_slot = np.empty(len(slot), np.int64)
        by_slot[slot] = np.arange(len(slot))
        yield row, entries.field("id").to_numpy()[by_slot], entries.field("digest").take(pa.array(by_slot)).to_pylist(), size <= SLOTS


def _roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = [_reduce(digests, whole)[-1][0] for _, _, digests, whole in _arrays(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("block"), pa.array(roots, pa.string()), batch.column("block"),
             pa.array([-(-size // SLOTS) for size in batch.column("size").to_pylist()], pa.int64())],
            names=["tree", "id", "digest", "place", "size"])


def _prove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        above = zip(batch.column("tree").to_pylist(), batch.column("root").to_pylist(), batch.column("proof").to_pylist())
        for (_, ids, digests, whole), (tree, root, rest) in zip(_arrays(batch), above):
            *levels, top = _reduce(digests, whole)
            proofs = []
            for slot in range(len(ids)):
                proof = []
                for level in levels:
                    other = slot ^ 1
                    proof.append(("<" if other < slot else ">") + level[other] if other < len(level) else "")
                    slot >>= 1
                proofs.append(proof + (rest or []))
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * len(ids)), pa.array(ids), pa.array([root or top[0]] * len(ids)), pa.array(proofs, pa.list_(pa.string()))],
                names=["tree", "id", "root", "proof"])


def build_trees(nodes: DataFrame) -> DataFrame:
    """``tree, id, root, proof`` of each of the ``nodes`` (``tree, id, digest, place, size``).

    A proof lists, from the leaves up, the digest that the node is hashed with: after ``<`` if
    it stands left of it, after ``>`` if right, and empty where the node is hashed alone.
    """
    slot = F.struct(F.col("place").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot"), "id", "digest")
    blocks = materialize(nodes.groupBy("tree", "size", F.shiftright("place", LEVELS).alias("block")).agg(
        F.collect_list(slot).alias("slots")), "slot-arrays")
    parts = blocks.filter(F.col("size") > SLOTS)
    if parts.isEmpty():
        joined = blocks.withColumn("root", F.lit(None).cast("string")).withColumn("proof", F.lit(None).cast("array<string>"))
    else:
        upper = build_trees(parts.mapInArrow(_roots, "tree string, id long, digest string, place long, size long"))
        joined = blocks.join(upper.withColumnRenamed("id", "block"), ["tree", "block"], "left")
    return joined.mapInArrow(_prove, PROOFS)


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """``tree, id, leaf, subroot, root, proof``: a row per distinct id of each group.

    A leaf is the digest of ``columns``. Groups are ordered by the bytes of their names, NULL
    first; there may be no more of them than one task can number. Rows of a group that repeat an id
    share its place, which the smallest of their digests takes, so equal rows are all proved
    and others are not. Rows without an id have no place. An empty table has an empty manifest.
    """
    named = docs.select(_tree(group_col).alias("tree"), F.col(id_col).cast("long").alias("id"), leaf_digest(columns).alias("digest"))
    leaves = materialize(named.filter("id IS NOT NULL").groupBy("tree", "id").agg(F.min("digest").alias("digest")), "leaves")
    lower = materialize(build_trees(with_places(leaves)).withColumnRenamed("root", "subroot"), "proofs")
    groups = lower.groupBy("tree").agg(F.min("subroot").alias("digest"))
    groups = materialize(groups.withColumn("id", F.row_number().over(Window.orderBy("tree")).cast("long") - 1), "groups")
    size = groups.count()
    top = build_trees(groups.select(F.lit("").alias("tree"), "id", "digest", F.col("id").alias("place"), F.lit(size).cast("long").alias("size")))
    top = groups.select("tree", "id").join(top.select("id", "root", F.col("proof").alias("rest")), "id").drop("id")
    return leaves.withColumnRenamed("digest", "leaf").join(lower, ["tree", "id"]).join(small_side(top, size), "tree").select(
        "tree", "id", "leaf", "subroot", "root", F.concat("proof", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives together with its proof."""
    def step(node: Column, other: Column) -> Column:
        digest = F.substring(other, 2, 64)
        return F.sha2(F.when(other.startswith("<"), F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(proof, leaf, step)


def verify_rows(docs: DataFrame, manifest: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """``<id_col>, leaf, subroot, root, proof, folded_root, verified`` for every row of ``docs``.

    ``leaf`` to ``proof`` are those of the manifest, ``folded_root`` is what the row as it is now gives
    with that proof, and ``verified`` tells whether this is the root. A row that the manifest
    does not know has NULLs and is not verified.
    """
    now = docs.select(F.col(id_col), _tree(group_col).alias("tree"), F.col(id_col).cast("long").alias("id"), leaf_digest(columns).alias("_now"))
    joined = now.join(manifest, ["tree", "id"], "left").withColumn("folded_root", folded(F.col("_now"), F.col("proof")))
    return joined.select(id_col, "leaf", "subroot", "root", "proof", "folded_root",
                         F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def proof_digest(proof: Column) -> Column:
    """One digest over the digests of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda other: F.substring(other, 2, 64)), ""), 256)
