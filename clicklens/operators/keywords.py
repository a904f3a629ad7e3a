"""Corrections of misspelled search keywords.

Comparing every two keywords would take their number squared. Two keywords that differ by few letters
share something exactly, by which they are joined before the exact distance decides:

* short keywords become equal when few letters are deleted from each;
* a long keyword is cut into one part more than letters may differ, so one of its parts occurs
  unchanged in the other keyword, at most that many places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize

MOST_EDITS = 2
#: One edit is allowed for so many letters.
LETTERS_AN_EDIT = 4
#: Longer keywords are compared by their parts.
SHORT = 20


def _without_one(word: Column) -> Column:
    """All texts that deleting one letter makes of a text."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))), lambda k: F.concat(word.substr(F.lit(1), k - 1), word.substr(k + 1, F.length(word))))


def _deletions(word: Column) -> Column:
    """A text and all that deleting up to two letters makes of it."""
    once = _without_one(word)
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _without_one))))


def _part(word: Column, length: Column, number: Column, shift: Column) -> Column:
    """Hash of the part `number` that a keyword of `length` letters would have in `word`, `shift` places on."""
    size = F.floor(length / (MOST_EDITS + 1)).cast("int")
    place = number * size + 1 + shift
    return F.when((place >= 1) & (place + size - 1 <= F.length(word)), F.xxhash64(length, number, word.substr(place, size)))


def _numbers(first: int, last: int) -> Column:
    return F.sequence(F.lit(first), F.lit(last))


def keyword_corrections(keywords: DataFrame) -> DataFrame:
    """For each of `keywords` (keyword, searches), which are distinct, the one that was probably meant: keyword, searches, correction,
    correction_searches, distance.

    Inserting, deleting or replacing a letter counts as one edit; a quarter of the keyword's letters, at most two, may be
    edited. The correction has more searches. The nearest is taken, of equally near ones the most frequent, then
    the first in the order of bytes. Keywords without correction are left out."""
    word, length = F.col("keyword"), F.length("keyword")
    # Keywords can run to thousands of letters, so what they share is joined by numbers that stand for them.
    keywords = materialize(keywords.select(F.monotonically_increasing_id().alias("id"), "keyword", "searches"))
    # They come from one small file, but what each shares takes long to find, so it is dealt over all tasks.
    dealt = keywords.repartition(int(keywords.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    wrong = dealt.where(length >= LETTERS_AN_EDIT)
    short = wrong.where(length <= SHORT).select("id", "searches", F.explode(_deletions(word)).alias("shared"))
    other = [F.col("id").alias("correction_id"), F.col("searches").alias("correction_searches")]
    near_short = dealt.where(length <= SHORT + MOST_EDITS).select(*other, F.explode(_deletions(word)).alias("shared"))
    parts = F.transform(_numbers(0, MOST_EDITS), lambda k: _part(word, length, k, F.lit(0)))
    long = wrong.where(length > SHORT).select("id", "searches", F.explode(parts).alias("shared"))
    places = F.flatten(F.transform(_numbers(-MOST_EDITS, MOST_EDITS), lambda more: F.flatten(
        F.transform(_numbers(0, MOST_EDITS), lambda k: F.transform(_numbers(-MOST_EDITS, MOST_EDITS), lambda shift: _part(word, length + more, k, shift)))
    )))
    near_long = dealt.where(length > SHORT - MOST_EDITS).select(*other, F.explode(F.array_distinct(places)).alias("shared"))

    def sharing(left: DataFrame, right: DataFrame) -> DataFrame:
        # Spark judges by the file of keywords, which is small, and would broadcast the many parts of all of them.
        pairs = left.hint("merge").join(right.hint("merge"), "shared")
        return pairs.where(F.col("correction_searches") > F.col("searches")).select("id", "correction_id")

    pairs = sharing(short, near_short).unionAll(sharing(long, near_long)).distinct()
    corrections = keywords.select(F.col("id").alias("correction_id"), word.alias("correction"), F.col("searches").alias("correction_searches"))
    pairs = pairs.join(keywords, "id").join(corrections, "correction_id")
    edits = F.levenshtein("keyword", "correction", MOST_EDITS)
    judged = pairs.withColumn("distance", edits).where(F.col("distance").between(1, F.floor(length / LETTERS_AN_EDIT)))
    best = F.min(F.struct("distance", (-F.col("correction_searches")).alias("fewer"), "correction")).alias("best")
    return judged.groupBy("keyword", "searches").agg(best).select(
        "keyword", "searches", "best.correction", (-F.col("best.fewer")).alias("correction_searches"), "best.distance"
    )
