"""Company names in article texts, and ranked search over the stored articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.text import words
from cinetally.operators.lineage import materialize, small_side
from cinetally.operators.phrases import phrase_places
from cinetally.operators.ranking import top_n_per_group
from cinetally.plans.articles import page_texts, parse_search_hits
from cinetally.sources.tables import read_table

# BM25: how soon further occurrences of a word stop counting, and how much a text's length matters.
SATURATION = 1.2
LENGTH_SHARE = 0.75
HITS_PER_QUERY = 5


def company_mentions(hits: DataFrame, texts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``post_url, keyword_id, keyword, mentions, found_by_search`` where a company is named or its search lists the article.

    ``hits`` are parsed search hits and ``texts`` extracted pages (``url, article``). An article's
    title comes from its latest response that gives one. Upper and lower case, punctuation and
    white space don't matter in names; a name without letters or digits is never mentioned.
    """
    hits = hits.filter("post_url IS NOT NULL")
    latest = F.max(F.when(F.col("title").isNotNull(), F.struct("response_id", -F.col("hit_pos"), "title")))
    articles = hits.groupBy("post_url").agg(latest["title"].alias("title")).join(
        texts.select(F.col("url").alias("post_url"), "article"), "post_url", "left")
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("article", F.lit("")))
    names = watchlist.select("keyword_id", words(F.col("keyword")).alias("phrase"))
    mentions = phrase_places(articles.select("post_url", words(text).alias("words")), names).groupBy("post_url", "keyword_id").agg(
        F.count("*").alias("mentions"))
    searched = hits.select("post_url", F.lower("keyword").alias("_key")).distinct().join(
        watchlist.select("keyword_id", F.lower("keyword").alias("_key")), "_key").select(
            "post_url", "keyword_id", F.lit(True).alias("found_by_search"))
    both = mentions.join(searched, ["post_url", "keyword_id"], "full").join(watchlist.select("keyword_id", "keyword"), "keyword_id")
    return both.select("post_url", "keyword_id", "keyword", F.coalesce("mentions", F.lit(0)).alias("mentions"),
                       F.coalesce("found_by_search", F.lit(False)).alias("found_by_search"))


def article_company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watchlist company that an article names, next to whether searching for it finds the article."""
    hits, _ = parse_search_hits(read_table(spark, data_dir, "search_responses"))
    return company_mentions(materialize(hits.select("response_id", "hit_pos", "post_url", "title", "keyword"), "hits"),
                            page_texts(read_table(spark, data_dir, "web_pages")), read_table(spark, data_dir, "watchlist"))


def inverted_index(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``word, <id_col>, occurrences, length``: a row per distinct word of each text. Ids are unique."""
    split = texts.select(id_col, words(F.col(text_col)).alias("_words"))
    rows = split.select(id_col, F.size("_words").alias("length"), F.explode("_words").alias("word"))
    return rows.groupBy("word", id_col, "length").agg(F.count("*").alias("occurrences"))


def search_texts(texts: DataFrame, queries: DataFrame, id_col: str, text_col: str, query_id: str, query_col: str,
                 n: int = HITS_PER_QUERY) -> DataFrame:
    """``<query_id>, place, <id_col>, score``: the ``n`` texts that fit each query best by BM25.

    Texts that are NULL don't count; empty ones do. A word that a query repeats counts once, and
    a text needs one of its words to be found. Scores that are equal to nine decimals are ordered
    by id. Only the index entries of query words are counted and scored, and each
    task keeps its best ``n`` per query before they are compared over all.
    """
    texts = materialize(texts.filter(F.col(text_col).isNotNull()).select(id_col, text_col), "texts")
    asked = queries.select(query_id, F.explode(F.array_distinct(words(F.col(query_col)))).alias("word"))
    wanted = asked.select("word").distinct()
    entries = inverted_index(texts, id_col, text_col).join(small_side(wanted, wanted.count()), "word", "left_semi")
    entries = materialize(entries, "index")
    held = entries.groupBy("word").agg(F.count("*").alias("d"))
    total = texts.agg(F.count("*").alias("N"), F.avg(F.size(words(F.col(text_col)))).alias("A"))
    weights = asked.join(held, "word").crossJoin(F.broadcast(total)).withColumn(  # one row with the totals
        "weight", F.log1p((F.col("N") - F.col("d") + 0.5) / (F.col("d") + 0.5)))
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("A"))
    part = F.col("weight") * F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + norm)
    scores = entries.join(weights, "word").groupBy(query_id, id_col).agg(F.sum(part).alias("score"))
    best = top_n_per_group(scores, [query_id], [F.round("score", 9).desc(), F.col(id_col)], n, "place")
    return best.select(query_id, F.col("place").cast("int"), id_col, "score")


def stored_article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most relevant stored articles for each watchlist company."""
    texts = page_texts(read_table(spark, data_dir, "web_pages"))
    return search_texts(texts, read_table(spark, data_dir, "watchlist"), "url", "article", "keyword_id", "keyword")
