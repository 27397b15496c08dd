"""Token ids in compact binary files for training, in the order of the document ids.

Each file holds a range of documents. All numbers are little-endian:

======================  =================================================================
``4s I I I Q Q``        ``TIDS``, bits per id, ids per block, number of blocks, of documents and of ids
int64 per document      document ids, ascending
uint64 per document     where the document ends, in ids from the start of the file
uint64 per block + 1    where each block starts, in bytes from the start of the packed ids
packed ids              each id in as few bits as the vocabulary needs, lowest bit first
======================  =================================================================

Any range of ids is read by unpacking the blocks it touches, all ids of a block at once.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.config import fresh_checkpoint_path
from cinetally.llm.bpe import WordMemory, ids_of_texts
from cinetally.llm.files import file_system
from cinetally.llm.wordhash import text_slices
from cinetally.operators.lineage import materialize

if TYPE_CHECKING:
    from tokenizers import Tokenizer

HEADER = "<4sIIIQQ"
BLOCK_IDS = 65_536
# A word that texts hardly hold; it is put between words that are encoded together.
MARK = "\x00"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits; every eight ids take ``bits`` bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for k in range(8):
        for byte in range(k * bits // 8, ((k + 1) * bits + 7) // 8):
            shift = 8 * byte - k * bits
            part = rows[:, k] >> np.uint64(shift) if shift >= 0 else rows[:, k] << np.uint64(-shift)
            out[:, byte] |= part.astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.zeros((len(packed), 8), np.uint32)
    for k in range(8):
        for byte in range(k * bits // 8, ((k + 1) * bits + 7) // 8):
            shift = 8 * byte - k * bits
            part = packed[:, byte].astype(np.uint32)
            out[:, k] |= part << np.uint32(shift) if shift >= 0 else part >> np.uint32(-shift)
    return out.reshape(-1)[:count] & np.uint32(2**bits - 1)


class TokenFile:
    """Random access to one file of token ids."""

    def __init__(self, path: str):
        system, name = file_system(path)
        self.file = system.open_input_file(name)
        magic, self.bits, self.block, blocks, documents, self.n_ids = struct.unpack(HEADER, self.file.read(struct.calcsize(HEADER)))
        if magic != b"TIDS":
            raise ValueError(f"{path} is no file of token ids")
        self.doc_ids = np.frombuffer(self.file.read(8 * documents), "<i8")
        self.ends = np.frombuffer(self.file.read(8 * documents), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(self.file.read(8 * (blocks + 1)), "<u8").astype(np.int64)
        self.data = self.file.tell()

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block
        self.file.seek(self.data + self.offsets[first])
        data = self.file.read(int(self.offsets[last + 1] - self.offsets[first]))
        return unpack(data, self.bits, stop - first * self.block)[start - first * self.block :]


def encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    """The ids of each word, many words at a time with a mark between them.

    That takes half the time of encoding them one by one, which is left to words among which
    the mark cannot be told from the rest.
    """
    one_by_one = lambda some: [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
    mark, out = one_by_one([MARK])[0], []
    groups = [words[i : i + 500] for i in range(0, len(words), 500)]
    joined = tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)
    for group, ids in zip(groups, (e.ids for e in joined)):
        marks = [i for i, x in enumerate(ids) if x == mark[0]] if len(mark) == 1 else []
        if len(marks) == len(group) - 1:
            out += [ids[i + 1 : j] for i, j in zip([-1, *marks], [*marks, len(ids)])]
        else:
            out += one_by_one(group)
    return out


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode each text, append ``end_id``, and write files to ``folder`` in ascending id order.

    Returns ``path, shard, n_ids``, one row per file; files are in the order of ``shard``.
    Ids are those of the tokenizers library without added special tokens; the tokenizer must
    drop white space, since words are encoded once each. NULL and empty texts hold only the end
    id. Repeated ids stand next to each other, and a NULL id is written as the smallest
    number. A file appears under its name only when it is complete, so a repeated task
    replaces it by an equal one. ``folder`` must be reachable from every executor.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        # A broadcast value lives as long as its Python worker, so later tasks find the words of earlier ones.
        state = shared.value
        if "tokenizer" not in state:
            state |= {"tokenizer": Tokenizer.from_str(state["definition"]), "known": WordMemory()}
        tokenizer, known = state["tokenizer"], state["known"]
        bits = max(1, (max(tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        end = np.array([end_id], np.uint32)
        doc_ids, sizes, blocks, rest = [], [], [], np.zeros(0, np.uint32)
        for batch in text_slices(batches, "text"):
            found = ids_of_texts(batch.column("text").to_pylist(), known, partial(encode_words, tokenizer))
            doc_ids.append(batch.column("id").fill_null(-(2**63)).to_numpy(zero_copy_only=False))
            sizes.append(np.array([len(f) + 1 for f in found]))
            rest = np.concatenate([rest, *[x for f in found for x in (f, end)]])
            full = len(rest) // BLOCK_IDS * BLOCK_IDS
            blocks += [pack(rest[i : i + BLOCK_IDS], bits) for i in range(0, full, BLOCK_IDS)]
            rest = rest[full:]
        if not doc_ids:
            return
        blocks += [pack(rest, bits)] if len(rest) else []
        ends = np.cumsum(np.concatenate(sizes))
        shard = TaskContext.get().partitionId()
        path = f"{folder}/part-{shard:06d}.ids"
        system, name = file_system(path)
        system.create_dir(os.path.dirname(name), recursive=True)
        unfinished = f"{name}.{uuid.uuid4().hex}"
        with system.open_output_stream(unfinished) as out:
            out.write(struct.pack(HEADER, b"TIDS", bits, BLOCK_IDS, len(blocks), len(ends), int(ends[-1])))
            out.write(np.concatenate(doc_ids).astype("<i8").tobytes())
            out.write(ends.astype("<u8").tobytes())
            out.write(np.cumsum([0, *map(len, blocks)]).astype("<u8").tobytes())
            for block in blocks:
                out.write(block)
        system.move(unfinished, name)
        yield pa.RecordBatch.from_pydict({"path": [path], "shard": pa.array([shard], pa.int32()), "n_ids": [int(ends[-1])]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    return materialize(ordered.mapInArrow(run, "path string, shard int, n_ids long"), "token-files")


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            file = TokenFile(path)
            starts = np.append(0, file.ends[:-1])
            at = 0
            while at < len(starts):  # about a million ids at once, or one document
                to = max(at + 1, int(np.searchsorted(file.ends, starts[at] + 1_000_000)))
                ids = file.read(int(starts[at]), int(file.ends[to - 1])).astype("<u4")
                parts = [ids[i:j] for i, j in zip(starts[at:to] - starts[at], file.ends[at:to] - starts[at])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids[at:to]), pa.array(starts[at:to] + start), pa.array([len(p) for p in parts], pa.int64()),
                     pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
                at = to


def read_token_index(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, read from the files themselves.

    ``start`` counts the ids of all documents before it, over all files; the checksum is the
    CRC-32 of the document's ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    spread = placed.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files below the checkpoint folder and read their index back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = write_token_files(docs, os.path.join(folder, "word_bpe_49k.json"), fresh_checkpoint_path(spark, "token-files"), end_id=1)
    return read_token_index(files)
