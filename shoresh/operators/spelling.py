"""Stored spellings within one edit of a text that nothing matched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters with another form at the end of a word, and the form they have elsewhere.
FINAL_LETTERS, PLAIN_LETTERS = "ךםןףץ", "כמנפצ"


def bare(text: Column) -> Column:
    """``text`` without combining marks and without white space at its ends."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{M}+", ""), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def folded(text: Column) -> Column:
    """The ``bare`` text with final letters in their plain form."""
    return F.translate(bare(text), FINAL_LETTERS, PLAIN_LETTERS)


def one_shorter(text: Column) -> Column:
    """``text`` and everything that leaving out one character makes of it."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.concat(
        F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def suggestions(texts: DataFrame, spellings: DataFrame, text: str = "target", spelling: str = "root") -> DataFrame:
    """``texts`` with the ``suggestion`` closest to each, at a ``distance`` of 0 or 1 edits, else NULLs.

    Both sides are compared :func:`folded`. Texts within one edit of each other become equal when at
    most one character is left out of each, so both sides are joined on what is left; no text meets
    more spellings than differ from it in one place or share such a remainder. Ties go to the first
    spelling in code-point order. ``texts`` must hold each text once.
    """
    index = (spellings.select(F.col(spelling).alias("_spelling")).where("_spelling IS NOT NULL").distinct()
             .groupBy(folded(F.col("_spelling")).alias("_near")).agg(F.min("_spelling").alias("_spelling"))
             .select("_near", "_spelling", F.explode(one_shorter(F.col("_near"))).alias("_left")))
    asked = texts.select(F.col(text).alias("_text"), folded(F.col(text)).alias("_folded"))
    distance = F.levenshtein("_folded", "_near", 1)
    best = (asked.select("_text", "_folded", F.explode(one_shorter(F.col("_folded"))).alias("_left")).join(index, "_left")
            .select("_text", F.struct(distance.alias("distance"), F.col("_spelling").alias("suggestion")).alias("_pair"))
            .where("_pair.distance >= 0").groupBy("_text").agg(F.min("_pair").alias("_best")))
    return texts.join(best, F.col(text) == F.col("_text"), "left").select(
        *texts.columns, F.col("_best.suggestion").alias("suggestion"), F.col("_best.distance").alias("distance"))
