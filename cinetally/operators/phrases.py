"""Find many phrases in many texts in one pass.

The phrases are indexed by their first word. Each word of a text is looked up there, and only
where a phrase begins are its other words compared, so the work follows the
words of the texts and not the number of phrases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.lineage import small_side


def phrase_places(texts: DataFrame, phrases: DataFrame, text_words: str = "words", phrase_words: str = "phrase") -> DataFrame:
    """The columns of both sides, without the words, and ``at``: a row per place where a phrase stands in a text.

    ``text_words`` and ``phrase_words`` are arrays of words; places count from 0. All words of a
    phrase must follow each other, places may overlap, and a phrase without words stands nowhere.
    The index is broadcast if it is small; otherwise the words of the texts are dealt to it.
    """
    index = phrases.filter(F.size(phrase_words) > 0).withColumn("_first", F.get(phrase_words, F.lit(0)))
    index = small_side(index, phrases.count())
    placed = texts.select("*", F.posexplode(text_words).alias("at", "_first"))
    found = placed.join(index, "_first").filter(F.slice(text_words, F.col("at") + 1, F.size(phrase_words)) == F.col(phrase_words))
    return found.drop("_first", text_words, phrase_words)
