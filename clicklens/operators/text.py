"""Word counts over document text.

Tokens are the maximal runs of characters containing neither a newline nor a
space: cutting text into lines at newlines and lines into words at single
spaces, then dropping empty tokens, gives exactly these runs. Tabs, carriage
returns and punctuation stay inside tokens, and there is no case folding.
The count is a hash aggregate with map-side combining, so frequent words cost
one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_count(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, count`` over every text (null text contributes nothing)."""
    return (
        texts.select(F.explode(F.split(F.col(text_col), "[\n ]", -1)).alias("word"))
        .where(F.col("word") != F.lit(""))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
