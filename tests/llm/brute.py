"""Plain one-machine versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, n: int) -> set[tuple]:
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def components(docs: dict, n: int, percent: int) -> dict:
    """doc_id -> (number of shingles, smallest linked id, links), comparing all texts that share a shingle."""
    sets = {d: shingles(t, n) for d, t in docs.items()}
    lists = defaultdict(list)
    for d, s in sets.items():
        for g in s:
            lists[g].append(d)
    parent, links = {d: d for d in docs}, Counter()

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for d, s in sets.items():
        both = Counter(e for g in s if len(lists[g]) > 1 for e in lists[g] if e < d)
        for e, c in both.items():
            if 100 * c >= percent * (len(s) + len(sets[e]) - c):
                a, b = find(d), find(e)
                parent[max(a, b)] = min(a, b)
                links.update((d, e))
    return {d: (len(sets[d]), find(d), links[d]) for d in docs}


def without_repeats(docs: dict, n: int) -> dict:
    """doc_id -> (words, removed words, digest of the kept words)."""
    words = {d: WORD.findall(t or "") for d, t in docs.items()}
    count = Counter(tuple(w[i : i + n]) for w in words.values() for i in range(len(w) - n + 1))
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - n + 1):
            if count[tuple(w[i : i + n])] > 1:
                gone.update(range(i, i + n))
        out[d] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def without_common_lines(docs: dict, least: int, copies: int) -> dict:
    """doc_id -> (lines, dropped lines, digest of the kept lines)."""
    lines = {d: (t or "").split("\n") for d, t in docs.items()}
    keys = {d: [x.strip(SPACE).translate(LOWER) for x in ls] for d, ls in lines.items()}
    held = defaultdict(set)
    for d, ks in keys.items():
        for k in ks:
            if len(k) >= least:
                held[k].add(d)
    out = {}
    for d, ls in lines.items():
        kept = [x for x, k in zip(ls, keys[d]) if len(held.get(k, ())) < copies or max(held[k]) == d]
        out[d] = (len(ls), len(ls) - len(kept), sha("\n".join(kept)))
    return out


def quality_counts(text: str | None) -> tuple:
    """(words, characters in words, symbols, repeated lines, words in repeated 3-word windows, base rule failed)."""
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = set()
    for i in range(len(words) - 2):
        if runs[tuple(words[i : i + 3])] > 1:
            repeated.update((i, i + 1, i + 2))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def license_phrases(text: str | None) -> tuple:
    """(words, places, first, last, labels) of the license phrases."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return (len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))


def model_scores(docs: list[str | None], target: list[str]) -> list[tuple]:
    """(words, target loss, background loss) of each text, from exact counts of words and word pairs."""
    split = lambda texts: [WORD.findall((t or "").translate(LOWER)) for t in texts]
    models = [(Counter(w for t in ts for w in t), Counter(p for t in ts for p in zip(t, t[1:]))) for ts in (split(target), split(docs))]
    sizes = [sum(words.values()) for words, _ in models]
    vocabulary = len(models[0][0] | models[1][0])
    out = []
    for text in split(docs):
        losses = []
        for (words, pairs), size in zip(models, sizes):
            scale, total = sizes[0] / size, 0.0
            for before, word in zip([None, *text], text):
                likely = (words[word] / size + 0.1 / vocabulary) / 1.1
                total -= math.log((pairs[before, word] * scale + 8 * likely) / (words[before] * scale + 8))
            losses.append(total / len(text) if text else None)
        out.append((len(text), *losses))
    return out
