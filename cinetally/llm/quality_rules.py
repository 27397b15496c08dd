"""Quality filtering by weak supervision instead of all-must-pass rules.

Each rule looks at one property of a text and votes *good*, votes *bad* or abstains.
Nobody states how reliable a rule is: expectation-maximisation estimates, from how the
rules agree over the whole corpus, the share of good texts and how often each rule votes
either way on good and on bad texts. A text is kept if its posterior probability of
being good is at least one half.

Votes are counted per combination before anything else, so each iteration reads a table
of at most 3 ** (number of rules) rows whatever the size of the corpus. Properties and
votes are DataFrame expressions computed within each row, without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.text import SPACE, SPACES
from cinetally.operators.lineage import materialize

# Texts with fewer words, or with a larger percentage of words in repeated windows, are rejected outright.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Per rule: two counts whose quotient is judged, the share up to which it votes good, and that from which it votes bad.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.15),
    "marks": ("n_marks", "word_chars", 0.08, 0.20),
    "exclamations": ("n_exclamations", "n_words", 0.05, 0.25),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.05, 0.30),
    "repeated_words": ("n_repeat_words", "n_words", 0.20, 0.40),
    "short_words": ("n_words", "word_chars", 0.33, 0.50),
    "long_words": ("word_chars", "n_words", 10.0, 15.0),
}

ITERATIONS = 25


def text_properties(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counted properties of each text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_exclamations``, ``n_marks`` (neither letter nor white space), ``n_lines`` (with a word), ``n_dup_lines`` (of these, equal to an
    earlier one) and ``n_repeat_words`` (words in 3-word windows found twice or more in the
    text). NULL counts as an empty text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    df = docs.withColumn("_words", F.split(trimmed, SPACES))
    df = df.withColumn("n_words", F.when(F.get("_words", F.lit(0)) == "", 0).otherwise(F.size("_words")).cast("long"))
    df = df.withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
    triples = F.arrays_zip(F.col("_words"), *[F.slice("_words", F.lit(k), F.size("_words")) for k in (2, 3)])
    df = df.withColumn("_windows", F.slice(
        F.transform(triples, lambda t: F.xxhash64(t)), F.lit(1), F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")))
    # Most texts repeat no window and are done here.
    df = df.withColumn("_windows", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), F.col("_windows")).otherwise(
            F.array().cast("array<bigint>")))
    # With its position in the low bits, a window's hash sorts next to its equals; they are compared by the full hash.
    df = df.withColumn("_low", F.expr("shiftleft(1L, length(bin(size(_windows)))) - 1"))
    df = df.withColumn("_sorted", F.sort_array(F.transform(
        "_windows", lambda h, i: h.bitwiseAND(F.bitwise_not("_low")).bitwiseOR(i.cast("long")))))

    def window(x: Column) -> Column:
        return F.get("_windows", x.bitwiseAND(F.col("_low")).cast("int"))

    twice = F.filter("_sorted", lambda x, i: (window(x) == F.coalesce(window(F.get("_sorted", i - 1)), F.bitwise_not(window(x))))
                     | (window(x) == F.coalesce(window(F.get("_sorted", i + 1)), F.bitwise_not(window(x)))))
    df = df.withColumn("_twice", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("_low")))))
    long = lambda n: F.lit(n).cast("long")
    df = df.withColumn("n_repeat_words", F.aggregate(
        "_twice", F.struct(long(0).alias("n"), long(-3).alias("last")),
        lambda a, at: F.struct((a["n"] + F.least(long(3), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"]))
    df = df.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""))
    df = df.withColumn("n_lines", F.size("_lines").cast("long")).withColumn(
        "n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    df = df.withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
    df = df.withColumn("n_marks", F.regexp_count(text, F.lit(r"[^\p{L}\s]")).cast("long"))
    df = df.withColumn("n_exclamations", (F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit("")))).cast("long"))
    return df.drop("_words", "_windows", "_low", "_sorted", "_twice", "_lines")


def rule_votes(rules: dict[str, tuple[str, str, float, float]] = RULES) -> list[Column]:
    """Per rule, a column ``_<name>``: 1 for good, -1 for bad, 0 for abstaining, as on texts without words."""
    out = []
    for name, (part, whole, good, bad) in rules.items():
        share = F.try_divide(F.col(part), F.col(whole))
        vote = F.when(share <= good, 1).when(share >= bad, -1).otherwise(0)
        out.append(F.when(F.col("n_words") > 0, vote).otherwise(0).alias(f"_{name}"))
    return out


@dataclass
class Rates:
    """How often a rule votes good and bad on good texts and on bad ones."""

    good_on_good: float
    bad_on_good: float
    good_on_bad: float
    bad_on_bad: float

    def weight(self, vote: Column) -> Column:
        """What a vote adds to the log odds of a good text; a vote never speaks against its own direction."""
        good = max(0.0, math.log(self.good_on_good / self.good_on_bad))
        bad = min(0.0, math.log(self.bad_on_good / self.bad_on_bad))
        return F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0)


# Before anything is learned, a bad vote is ten times as likely on a bad text.
FIRST_GUESS = Rates(0.9, 0.03, 0.6, 0.3)


def posterior(share: float, rates: dict[str, Rates]) -> Column:
    """Probability that a text with these votes is good."""
    odds = F.lit(math.log(share / (1 - share)))
    for name, r in rates.items():
        odds = odds + r.weight(F.col(f"_{name}"))
    return 1 / (1 + F.exp(-odds))


def fit_rates(votes: DataFrame, names: list[str], iterations: int = ITERATIONS) -> tuple[float, dict[str, Rates]]:
    """The share of good texts and each rule's rates, estimated from the votes alone.

    Each rate is smoothed by one vote, so a rule that never votes carries no weight. Without
    any texts the first guess is returned.
    """
    columns = [f"_{name}" for name in names]
    counted = materialize(votes.groupBy(*columns).agg(F.count("*").alias("n")).coalesce(1), "votes")
    share, rates = 0.9, {name: FIRST_GUESS for name in names}
    good, bad = F.col("n") * F.col("p"), F.col("n") * (1 - F.col("p"))
    sums = [F.sum(F.when(F.col(c) == vote, part).otherwise(0.0)) for c in columns for part in (good, bad) for vote in (1, -1)]
    for _ in range(iterations):
        n_good, n_bad, *cast = counted.withColumn("p", posterior(share, rates)).agg(F.sum(good), F.sum(bad), *sums).first()
        if n_good is None:
            break
        before, share = share, min(max((n_good + 1) / (n_good + n_bad + 2), 0.01), 0.99)
        rates = {name: Rates(*[(cast[4 * k + i] + 1) / ((n_good, n_good, n_bad, n_bad)[i] + 3) for i in range(4)])
                 for k, name in enumerate(names)}
        if abs(share - before) < 1e-6:
            break
    return share, rates


def base_failed() -> Column:
    """Whether a text is too short or repeats itself too much to be kept, whatever the rules say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge_quality(properties: DataFrame) -> DataFrame:
    """The rows of ``text_properties`` with ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED_PERCENT`` percent of words in repeated windows; they are never kept.
    NULL and empty texts have no words and fail. Every row is judged on its own, so repeated
    rows get equal results, and other columns are passed on; columns named like a result
    are replaced. An empty table stays empty. The rows are written once to the checkpoint
    folder, since they are read for the fit and for the verdicts.
    """
    votes = rule_votes()
    known = materialize(properties, "properties").select("*", *votes)
    share, rates = fit_rates(known, list(RULES))
    judged = known.withColumn("base_failed", base_failed()).withColumn("p_good", posterior(share, rates))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
    return judged.drop(*[f"_{name}" for name in RULES])


def keep_good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns as they were.

    The texts are read once for the fit and once for the verdicts instead of being written
    in between, so memory and disk hold no copies of them. NULL and empty texts go. Repeated
    rows are all kept or all go, and an empty table stays empty.
    """
    known = text_properties(docs.select(F.struct("*").alias("_row")), f"_row.{text_col}").select("*", *rule_votes())
    share, rates = fit_rates(known, list(RULES))
    # Spark would test rows before it counts, counting anew for each use of a count, if the test didn't need the row number.
    counted = known.withColumn("_at", F.monotonically_increasing_id())
    return counted.filter(~base_failed() & (posterior(share, rates) >= 0.5) & (F.col("_at") >= 0)).select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the properties it rests on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(text_properties(docs).drop("text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
