"""The corpus operators against plain versions, on small made-up rows and on the test tables."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinetally.llm.bpe import encode_and_decode
from cinetally.llm.decontamination import common_subsequence, contaminated
from cinetally.llm.license_scan import scan_licenses
from cinetally.llm.line_dedup import dedup_lines
from cinetally.llm.lm_scoring import score_texts
from cinetally.llm import ngram_join
from cinetally.llm.ngram_join import ngram_components
from cinetally.llm.quality_classifier import classify_quality
from cinetally.llm.quality_rules import judge_quality, text_properties
from cinetally.llm.substring_dedup import remove_repeated_passages
from cinetally.llm.token_files import pack, read_token_index, unpack, write_token_files
from tests.llm import brute

SCHEMA = "doc_id BIGINT, text STRING, n_words STRING, lang STRING, source STRING"


def made_up_texts() -> dict[int, str | None]:
    """Invented documents: copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["the", "of", "Ab", "cé", "din,", "ef|g", "HI!", "jo", "ku", "la"]) for _ in range(n))
    base, passage, line = say(300), say(45), "A line that many documents share"
    texts = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "One", 6: "\x0bßÉ \n\n#", 7: base, 8: base, 9: base.upper()}
    for i in range(10, 16):
        words = base.split()
        words[i * 7] = f"changed{i}"
        texts[i] = " ".join(words)
    for i in range(20, 24):
        texts[i] = f"{say(30)}\n{passage}\n{line}\n{say(20)} released under the MIT License."
        texts[i + 10] = f"  {line.upper()}\t\n{say(80)}\nGNU General Public License, mit  license"
    texts[40] = f"{passage} x {passage}"
    texts[41] = say(30_000)
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", None, None) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_components(docs, texts, length, percent):
    got = rows(ngram_components(docs, length=length, percent=percent), "n_shingles", "component_id", "n_links")
    assert got == brute.components(texts, length, percent)


def test_repeated_passages(docs, texts):
    assert rows(remove_repeated_passages(docs, window=35), "n_words", "n_removed", "kept_sha256") == brute.without_repeats(texts, 35)


def test_common_lines(docs, texts):
    out = dedup_lines(docs)
    assert rows(out, "n_lines", "n_dropped", F.sha2("text", 256)) == brute.without_common_lines(texts, 20, 3)
    assert {r.n_words for r in out.collect()} == {"kept"}


def test_common_lines_with_repeated_and_missing_ids(spark):
    """Each row loses its own lines only, and one row keeps the shared line."""
    line = "a line that many documents share"
    texts = [(7, f"a\nb\n{line}"), (7, "one\ntwo\nthree\nfour"), (7, f"{line}\nc"), (None, f"d\ne\nf\ng\n{line}"), (None, "h"), (9, line), (9, line)]
    out = dedup_lines(spark.createDataFrame(texts, "doc_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in out) == [
        (0, "d\ne\nf\ng", 1), (0, "h", 0), (7, "a\nb", 1), (7, "c", 1), (7, "one\ntwo\nthree\nfour", 0), (9, "", 1), (9, line, 0)]


def test_near_duplicates_keep_one_row_of_each_group(spark, texts):
    base, near = texts[7], texts[10]
    rows = [(5, base), (5, base), (3, near), (None, base), (None, "alone"), (None, "twice"), (None, "twice"), (8, "other")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(3, near), (0, "alone"), (0, "twice"), (8, "other")])


def test_encoding_stage_returns_the_encoded_documents(spark):
    docs = spark.createDataFrame([(1, "the film"), (None, None)], "doc_id BIGINT, text STRING")
    out = {r.doc_id: (len(r.ids) > 0, r.decoded != "") for r in corpus_pipeline.encoding(spark, docs, "").collect()}
    assert out == {1: (True, True), None: (False, False)}


def test_quality_properties(docs, texts):
    got = rows(judge_quality(text_properties(docs)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {i: brute.quality_counts(t) for i, t in texts.items()}


def test_license_phrases(docs, texts):
    got = rows(scan_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == {i: brute.license_phrases(t) for i, t in texts.items()}


def test_license_notices_need_different_places_in_order(spark):
    """Made-up texts around the MIT notice: whole, with a word changed and one added, one phrase of it repeated, and its parts out of order."""
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software"
    words = notice.split()
    texts = [notice, notice.replace("any person", "any other person"), "free of charge " * 6, " ".join(words[8:] + words[:8]),
             "free of charge " * 200 + notice]
    got = rows(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")), "labels", "score")
    assert got == {0: ("mit", 1.0), 1: ("mit", pytest.approx(14 / 15)), 2: ("", 0.0), 3: ("", 0.0), 4: ("mit", 1.0)}


def test_encoding_equals_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = docs.sparkSession.createDataFrame([(50, "a<|endoftext|>b it's 'tis 2024 ½"), (51, "é ΣΑΣ İ \x00 🎬👍")], "doc_id BIGINT, text STRING")
    every = docs.select("doc_id", "text").unionByName(odd)
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in every.collect()}
    got = rows(encode_and_decode(every, path), "ids", "decoded")
    assert got == {i: (ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want.items()}
    folder = tempfile.mkdtemp(prefix="cinetally-ids-")
    index = read_token_index(write_token_files(every, path, folder, end_id=1)).orderBy("doc_id").collect()
    assert [r.doc_id for r in index] == sorted(want)
    assert [r.n_tokens for r in index] == [len(want[i]) + 1 for i in sorted(want)]
    assert [r.start for r in index] == np.cumsum([0, *[r.n_tokens for r in index[:-1]]]).tolist()


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype(np.uint32)
    assert (unpack(pack(ids, bits), bits, len(ids)) == ids).all()
    assert len(pack(ids, bits)) == 126 * bits


def test_contamination_finds_items_and_rewordings(spark, docs):
    """Invented items: one quoted, one reworded with its answer, one absent."""
    words = [hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(90)]
    items = [(1, " ".join(words[:30])), (2, " ".join(words[30:60])), (3, " ".join(words[60:])), (4, None), (5, "")]
    reworded = " ".join(w if i % 3 or i > 20 else "other" for i, w in enumerate(words[30:60]))
    more = spark.createDataFrame([(60, f"so it is {items[0][1].upper()}! yes"), (61, f"and then {reworded} end")], "doc_id BIGINT, text STRING")
    found = contaminated(docs.select("doc_id", "text").unionByName(more), spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(60, 1), (61, 2)]
    assert common_subsequence(np.array([1, 2, 3, 2, 5]), np.array([2, 9, 3, 5, 2])) == 3


def auc(pairs) -> float:
    good, bad = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


def test_held_out_quality(spark, sf001):
    """Fit on half of the labels, judge the other half."""
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    seen, unseen = labels.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 1")
    judged = classify_quality(docs, seen, ["source", "lang"]).join(unseen, "doc_id").select("p_good", "quality").collect()
    assert auc([(r.p_good, r.quality) for r in judged]) > 0.95
    target = docs.join(seen.filter("quality = 1"), "doc_id", "left_semi")
    scored = score_texts(docs, target).join(unseen, "doc_id").dropna(subset=["score"]).select("score", "quality").collect()
    assert auc([(-r.score, r.quality) for r in scored]) > 0.6


def test_model_scores_use_exact_counts(spark, docs, texts):
    """Also with more distinct word pairs than a million, in several blocks of text."""
    rng = np.random.default_rng(3)
    many = {100 + i: " ".join(map(str, rng.integers(0, 400_000, 120_000))) for i in range(12)}
    target = [texts[7], many[100]]
    every = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(many.items()), "doc_id BIGINT, text STRING"))
    got = rows(score_texts(every, spark.createDataFrame([(t,) for t in target], "text STRING")), "n_words", "target_loss", "background_loss")
    want = dict(zip([*texts, *many], brute.model_scores([*texts.values(), *many.values()], target)))
    assert got.keys() == want.keys()
    for i, (n, *losses) in want.items():
        assert got[i][0] == n and got[i][1:] == (pytest.approx(losses[0]), pytest.approx(losses[1]))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    for out in (ngram_components(none), remove_repeated_passages(none), dedup_lines(none), judge_quality(text_properties(none)),
                scan_licenses(none), score_texts(none, none), classify_quality(none, labels, ["source"]), contaminated(none, items)):
        assert out.count() == 0
    assert contaminated(docs, items).count() == 0
    assert {r.kept for r in classify_quality(docs, labels, ["source", "lang"]).collect()} == {True}
    assert {r.score for r in score_texts(docs, none).collect()} <= {None, 0.0}


def test_split_groups_of_near_copies_keep_every_link(spark, monkeypatch):
    """Made-up near copies whose groups need several blocks, by number of texts and by length."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    near = {i: " ".join(w if rng.random() > 0.02 else f"x{rng.random()}" for w in base) for i in range(90)}
    docs = spark.createDataFrame([*near.items()], "doc_id BIGINT, text STRING")
    want = brute.components(near, 4, 85)
    assert max(links for _, _, links in want.values()) > 20
    for limit, value in (("BLOCK", 20), ("BLOCK_NGRAMS", 1500)):
        with monkeypatch.context() as m:
            m.setattr(ngram_join, limit, value)
            assert rows(ngram_components(docs, length=4, percent=85), "n_shingles", "component_id", "n_links") == want
