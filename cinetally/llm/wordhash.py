"""Words of many texts as 64-bit hashes, computed with numpy on Arrow buffers.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; in UTF-8 these
separators never occur inside a character. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; temporary arrays take about forty times as much.
SLICE_BYTES = 2_000_000

SEPARATORS = b" \t\n\x0b\x0c\r"
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _byte_values(lower: bool, plain: bool) -> np.ndarray:
    """A random number per byte of a word, 0 for separators."""
    values = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
    values[[b for b in range(128) if not chr(b).isalnum()] if plain else list(SEPARATORS)] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {(lower, plain): _byte_values(lower, plain) for lower in (False, True) for plain in (False, True)}
_POWERS = np.cumprod(np.full(4096, 0xD1342543DE82EF95, _U64))


@dataclass
class Words:
    """Words of a slice of texts, in order.

    ``first`` has one entry more than there are texts: text ``i`` holds the words
    ``first[i]`` to ``first[i + 1]``. ``begin`` and ``end`` are byte offsets into ``data``.
    """

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and the offsets between them; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Find and hash the words of each text.

    ``lower`` treats A-Z as a-z; ``plain`` also takes ASCII punctuation as separators.
    """
    data, offsets = text_buffer(texts)
    values = _VALUES[lower, plain]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values[data] != 0
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] = inside[1:-1][inner]
    ends[inner - 1] = inside[1:-1][inner - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begin), _U64)
    at = 0
    while at < len(begin):
        # A piece of about a million bytes, or one word if that is longer.
        to = max(at + 1, int(np.searchsorted(begin, begin[at] + 1_000_000)))
        low, high = begin[at], end[to - 1]
        spans = np.diff(begin[at:to], append=high)
        place = np.arange(high - low) - np.repeat(begin[at:to] - low, spans)
        terms = values[data[low:high]] * _POWERS[place & 4095]
        hashes[at:to] = np.add.reduceat(terms, begin[at:to] - low)
        at = to
    return Words(data, begin, end, np.searchsorted(begin, offsets), mix(hashes))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by joining runs of doubled length."""
    out, covered, runs, size = None, 0, words, 1
    while True:
        if length & size:
            if out is None:
                out = runs
            else:
                n = min(len(out), len(runs) - covered)
                out = mix(out[:n] * _U64(0x9FB21C651E98DF25) + runs[covered : covered + n])
            covered += size
        if covered == length:
            return out[: max(0, len(words) - length + 1)]
        if len(runs) <= size:
            return np.zeros(0, _U64)
        runs = mix(runs[:-size] * _U64(0xC2B2AE3D27D4EB4F) + runs[size:])
        size *= 2


def text_slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = text_buffer(column)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
