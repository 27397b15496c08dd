"""Find license statements by diagonal voting.

Every pair of neighbouring words is hashed and joined to the places where the license
templates hold that pair. A statement quoted in a text puts its matches on one diagonal
(place in the text minus place in the template), so matches are counted per diagonal.
Diagonals a few words apart are merged, which bridges inserted and missing words. A merged
span counts if its matches, taken in the order of both text and template, cover enough
different places of the template. Everything is DataFrame code; the
templates are parameters, so the table of their pairs is small and is broadcast.
A hash of id and text stands for a row, so rows need no ids of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.llm.text import lower_ascii

# Phrases that name a license; each place where the words follow each other counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences from public license notices, in plain words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "released into the public domain": "public-domain",
}

# A notice of at least LONG words may miss some: this share of its pairs must be there. Shorter ones must be complete.
LONG = 10
MIN_COVER = 0.7
# Diagonals at most this many words apart belong together.
MERGE = 3

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """A-Z lower-cased runs of digits, letters and non-ASCII characters, as SQL over ``_parts``."""
    return F.split(lower_ascii(F.coalesce(text, F.lit(""))), _SEPARATORS)


def _without_edges(parts: str) -> Column:
    """Drop the empty pieces that separators at either end leave."""
    first = F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0)
    last = F.when((F.size(parts) > 1) & (F.get(parts, F.size(parts) - 1) == ""), 1).otherwise(0)
    return F.slice(parts, first + 1, F.size(parts) - first - last)


def _pair_hashes(words: str) -> Column:
    """A hash per two neighbouring words."""
    pairs = F.transform(F.arrays_zip(F.col(words), F.slice(words, F.lit(2), F.size(words))), lambda p: F.xxhash64(p))
    return F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``pair, template, label, is_phrase, size, place``: every word pair of every template."""
    rows = [F.struct(F.lit(t).alias("template"), F.lit(label).alias("label"), F.lit(kind).alias("is_phrase"))
            for kind, group in ((True, phrases), (False, notices)) for t, label in group.items()]
    table = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", F.split("template", " "))
    table = table.withColumn("size", F.size("words") - 1)
    return table.select("template", "label", "is_phrase", "size", "words", F.posexplode(_pair_hashes("words")).alias("place", "pair"))


def _places_in_order(matches: Column, size: Column) -> Column:
    """The most matches (``at``, ``place``; sorted) that ascend in text and template, each at most MERGE diagonals from the one before."""
    def step(state: Column, match: Column) -> Column:
        fits = lambda end: ((end["at"] < match["at"]) & (end["place"] < match["place"])
                            & (F.abs(match["at"] - match["place"] - end["at"] + end["place"]) <= MERGE))
        before = F.transform(F.filter(state["ends"], fits), lambda end: end["length"])
        length = F.coalesce(F.array_max(before), F.lit(0)) + 1
        # Ends further back are out of reach, so long texts take linear time.
        near = F.filter(state["ends"], lambda end: end["at"] + size + MERGE >= match["at"])
        end = F.struct(match["at"].alias("at"), match["place"].alias("place"), length.alias("length"))
        return F.struct(F.greatest(state["best"], length).alias("best"), F.concat(near, F.array(end)).alias("ends"))

    none = F.array().cast("array<struct<at:int,place:int,length:int>>")
    return F.aggregate(matches, F.struct(F.lit(0).alias("best"), none.alias("ends")), step, lambda state: state["best"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """``<id_col>, n_words, n_base, first_word, last_word, base_labels, labels, score`` per row of ``docs``.

    ``n_base`` counts the places of the phrases (of at least two words), ``first_word`` and
    ``last_word`` are their smallest and largest start, and ``base_labels`` their labels.
    ``labels`` adds those of the notices found. ``score`` is the largest covered share of a
    template that counts, 0 without any. NULL and empty texts have no words. Each row
    has its own places, also if its id is repeated or NULL. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("own"), F.xxhash64(id_col, text_col).alias("id"), plain_words(F.col(text_col)).alias("_parts"))
    texts = texts.select("own", "id", _without_edges("_parts").alias("words"))
    pairs = F.broadcast(template_pairs(docs.sparkSession, phrases, notices).withColumnRenamed("words", "expected"))
    placed = texts.select("id", "words", F.posexplode(_pair_hashes("words")).alias("at", "pair")).join(pairs, "pair")
    placed = placed.filter(F.slice("words", F.col("at") + 1, 2) == F.slice("expected", F.col("place") + 1, 2))
    template = ["id", "template", "label", "is_phrase", "size"]
    diagonals = placed.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places")).withColumn("votes", F.size("places"))
    whole = diagonals.filter("is_phrase AND votes = size").select(
        "id", "label", "is_phrase", F.col("diagonal").alias("start"), F.lit(1.0).alias("cover"))
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MERGE, F.lit(False)).cast("int")
    merged = diagonals.filter("NOT is_phrase").withColumn("far", far).withColumn("span", F.sum("far").over(order))
    matches = F.transform("places", lambda p: F.struct((F.col("diagonal") + p).alias("at"), p.alias("place")))
    merged = merged.groupBy(*template, "span").agg(F.min("diagonal").alias("start"), F.max("votes").alias("best"),
                                                   F.flatten(F.collect_list(matches)).alias("matches"))
    covered = F.size(F.array_distinct("matches.place")) / F.col("size")
    in_order = _places_in_order(F.array_sort("matches"), F.col("size")) / F.col("size")
    cover = F.when(F.col("size") + 1 < LONG, F.when(F.col("best") >= F.col("size"), 1.0)).when(covered >= MIN_COVER, in_order)
    found = merged.select("id", "label", "is_phrase", "start", cover.alias("cover")).filter(F.col("cover") >= MIN_COVER)
    phrase = lambda column: F.when(F.col("is_phrase"), F.col(column))
    listed = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    results = whole.unionByName(found).groupBy("id").agg(
        F.count(phrase("start")).alias("n_base"), F.min(phrase("start")).cast("long").alias("first_word"),
        F.max(phrase("start")).cast("long").alias("last_word"), listed(phrase("label")).alias("base_labels"),
        listed(F.col("label")).alias("labels"), F.max("cover").alias("score"))
    out = texts.select("own", "id", F.size("words").cast("long").alias("n_words")).join(results, "id", "left").drop("id")
    return out.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}).withColumnRenamed("own", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in all documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
