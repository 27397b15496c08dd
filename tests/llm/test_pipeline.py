"""The pipeline's stages on made-up rows: repeated and missing ids, and columns named like counts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cinetally.llm.bpe import REMEMBERED_BYTES, WordMemory

SCHEMA = "doc_id BIGINT, text STRING, n_words STRING, n_dropped STRING, n_chars BIGINT"
ITEM = "seven grey herons watched the ferry leave the old harbour before the storm came over the northern hills"


def prose(seed: int, n: int = 120) -> str:
    """Invented text of common and rare words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "a", "of", "river", "stone", "while", "under"]) if i % 2 else f"w{rng.randrange(10**6)}"
                    for i in range(n))


@pytest.fixture()
def data_dir(spark, out_dir):
    """A folder with an invented benchmark and documents."""
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id BIGINT, text STRING").write.parquet(f"{out_dir}/benchmark.parquet")
    line = "this line stands in many documents"
    texts = [(1, prose(1)), (1, f"{prose(2)} {ITEM}"), (None, f"{prose(3)} {ITEM} {prose(4)}"), (None, prose(5)), (2, None), (3, "too short"),
             *[(4 + i, f"{prose(6 + i)}\n{line}") for i in range(4)], (20, prose(1))]
    rows = [(i, t, "mine", "yours", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    return out_dir


def rows(df):
    return sorted((r.doc_id or 0, r.text, r.n_words, r.n_dropped, r.n_chars) for r in df.collect())


def test_quality_rules_keep_whole_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = corpus_pipeline.quality_rules(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert rows(kept) == rows(docs.filter("length(text) > 20"))
    assert corpus_pipeline.quality_rules(spark, docs.limit(0), data_dir).count() == 0


def test_line_dedup_keeps_other_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id BETWEEN 4 AND 7")
    out = rows(corpus_pipeline.line_dedup(spark, docs, data_dir))
    assert out == [(4 + i, t := prose(6 + i) + "\nthis line stands in many documents" * (i == 3), "mine", "yours", len(t)) for i in range(4)]


def test_decontamination_judges_each_row_by_its_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert rows(corpus_pipeline.decontamination(spark, docs, data_dir)) == rows(docs.filter(f"coalesce(text, '') NOT LIKE '%{ITEM}%'"))


def test_run_applies_every_stage(spark, data_dir):
    out = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(r.doc_id or 0 for r in out) == [0, 1, 4, 5, 6, 7]
    assert all(len(r.ids) and r.decoded for r in out)


def test_word_memory_is_bounded_and_keeps_the_first_words():
    known = WordMemory()
    for i in range(REMEMBERED_BYTES // 180):
        known[b"%09d" % i] = b"\1\0\0\0"
    n = len(known)
    known.make_room()
    assert len(known) == n // 2 and b"%09d" % 0 in known and known.size < REMEMBERED_BYTES
