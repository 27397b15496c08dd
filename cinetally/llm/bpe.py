"""Byte-pair encoding of texts by walking the trie of their distinct words.

Tokenizers with word ends encode each word on its own. The encoding of a word's prefix is
fixed by its last token: what comes before that token is the encoding of a shorter
prefix. So each node of the trie of words needs only one state, its last token, found from
the states above it: the one token that ends there and stays apart from the token before
it. Words that share a prefix share that work, and every word's tokens are read backwards
from its leaf.

Normalisation and the split into pieces are the tokenizers library's own.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.wordhash import text_slices

# Memory for encoded words in each Python worker.
REMEMBERED_BYTES = 100_000_000
# What a word takes besides its own bytes and those of its ids.
ENTRY_BYTES = 170
# Pairs of tokens whose compatibility is remembered, at about 250 bytes each.
REMEMBERED_PAIRS = 200_000


class WordMemory(dict):
    """The ids of words seen so far, as bytes, in bounded memory.

    When it is full, the words that came last go: the common ones come first.
    """

    size = 0

    def make_room(self) -> None:
        if self.size > REMEMBERED_BYTES:
            oldest = list(islice(self.items(), len(self) // 2))
            self.clear()
            self.size = 0
            for word, ids in oldest:
                self[word] = ids

    def __setitem__(self, word: bytes, ids: bytes) -> None:
        super().__setitem__(word, ids)
        self.size += len(word) + len(ids) + ENTRY_BYTES


class TrieEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model = parts["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end or model.get("continuing_subword_prefix") or parts.get("post_processor"):
            raise ValueError("only BPE tokenizers that mark word ends and add no prefixes are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.rank = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.longest = max(map(len, self.ids))
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.apart: dict[tuple[str, str], bool] = {}

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.end) and token != self.end:
            stem = token[: -len(self.end)]
            return [*stem[:-1], stem[-1] + self.end]
        return list(token)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging, used on short inputs to learn which tokens stay apart."""
        while len(symbols) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.rank):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether ``token`` follows ``before`` as a token of its own; with ``before`` empty, whether it is one at all."""
        known = self.apart.get((before, token))
        if known is None:
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            both = [before, token] if before else [token]
            known = self.apart[before, token] = self._merge([s for t in both for s in self._symbols(t)]) == both
        return known

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each distinct piece, in one depth-first walk of their trie.

        Sorted order visits the trie depth first; the states of the current path are kept, and
        those of the prefix shared with the previous piece are reused. A piece's last
        character carries the word end, so its node is never shared.
        """
        out: dict[str, list[int]] = {}
        ids, apart, longest = self.ids, self.apart, self.longest
        path = ""
        last = [""]  # the last token of each prefix, the empty one included
        starts = [0]  # where that token starts
        for piece in sorted(set(pieces)):
            size = len(piece)
            shared, most = 0, min(len(path), size) - 1
            while shared < most and path[shared] == piece[shared]:
                shared += 1
            del last[shared + 1 :], starts[shared + 1 :]
            for stop in range(shared + 1, size + 1):
                mark = self.end if stop == size else ""
                for start in range(max(0, stop - longest), stop):
                    token = piece[start:stop] + mark
                    if token in ids:
                        alone = apart.get((last[start], token))
                        if self._stay_apart(last[start], token) if alone is None else alone:
                            break
                else:
                    raise ValueError(f"no token ends {piece[:stop]!r}")
                last.append(token)
                starts.append(start)
            path, found, at = piece, [], size
            while at:
                found.append(ids[last[at]])
                at = starts[at]
            out[piece] = found[::-1]
        return out

    def _split(self, parts: list[str]) -> list[list[str]]:
        """The pieces of each part; parts hold no ASCII white space."""
        joined = " ".join(parts)
        normal = self.tokenizer.normalizer.normalize_str
        if joined.split() == parts:  # one call for all of them
            plain = normal(joined).split(" ")
        else:  # a part with other white space, which may become a blank
            plain = [normal(p) for p in parts]
        out: list[list[str]] = []
        end = -1
        ends = iter(accumulate(len(p) + 1 for p in plain))
        for piece, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(plain)):
            while start >= end:
                end = next(ends)
                out.append([])
            out[-1].append(piece)
        return out + [[] for _ in range(len(parts) - len(out))]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word (text without white space), special tokens included."""
        special = {}
        for content, number in self.special.items():
            for at, word in enumerate(words):
                if content in word:
                    special[at] = [x for p in special.get(at, [word]) for x in self._around(p, content, number)]
        plain = iter(self._split([word for at, word in enumerate(words) if at not in special]))
        split = [[x for p in special[at] for x in ([p] if isinstance(p, int) else self._split([p])[0] if p else [])]
                 if at in special else next(plain) for at in range(len(words))]
        ids = self.encode_pieces(p for pieces in split for p in pieces if isinstance(p, str))
        return [[i for p in pieces for i in ([p] if isinstance(p, int) else ids[p])] for pieces in split]

    @staticmethod
    def _around(part: str | int, content: str, number: int) -> list[str | int]:
        if isinstance(part, int):
            return [part]
        pieces = part.split(content)
        return [x for i, p in enumerate(pieces) for x in ([number, p] if i else [p])]


def ids_of_texts(texts: list[str | None], known: WordMemory,
                 encode: Callable[[list[str]], list[list[int]]]) -> list[np.ndarray]:
    """The ids of each text, encoding only words that ``known`` does not hold yet."""
    words = [(text or "").encode().split() for text in texts]
    known.make_room()
    new = list({w for text in words for w in text if w not in known})
    for at in range(0, len(new), 50_000):
        part = new[at : at + 50_000]
        for word, ids in zip(part, encode([w.decode() for w in part])):
            known[word] = array("I", ids).tobytes()
    return [np.frombuffer(b"".join([known[w] for w in text]), np.uint32) for text in words]


def as_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrow lists of ints."""
    ends = np.append(0, np.cumsum([len(a) for a in arrays])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint32)]).astype(np.int32)))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, ids, decoded``: each text's token ids, and the text that they decode to.

    The ids are those of the tokenizers library without added special tokens, truncation or
    padding; special tokens written in a text are recognised. Decoding joins the tokens by
    one space, as the library does for a tokenizer without a decoder. ``tokenizer_file`` is
    read on the driver. NULL and empty texts have no ids and decode to an empty text. Each row
    is encoded on its own, repeated ones too; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A broadcast value lives as long as its Python worker, so later tasks find the words of earlier ones.
        state = shared.value
        if "encoder" not in state:
            state |= {"encoder": TrieEncoder(state["definition"]), "known": WordMemory()}
        encoder, known = state["encoder"], state["known"]
        tokens = {number: token for token, number in [*encoder.ids.items(), *encoder.special.items()]}
        for batch in text_slices(batches, "text"):
            found = ids_of_texts(batch.column("text").to_pylist(), known, encoder.encode_words)
            decoded = [" ".join([tokens[i] for i in ids.tolist()]) for ids in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), as_lists(found), pa.array(decoded, pa.string())],
                                             names=["id", "ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoding_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The number of tokens of each text, and digests of its ids and of the decoded text."""
    return encoded.select(id_col, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; the tokenizer's folder defaults to ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(encode_and_decode(docs, os.path.join(folder, "word_bpe_49k.json")))
