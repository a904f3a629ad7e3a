"""Exact inner-product search by term-at-a-time accumulation.

Every vector component, scaled to an integer, is a term with a weight. Its
postings are the rows of a block in which it is not zero. For a block of queries, each
term's postings add query weight x row weight to a dense array of scores; the
best of each query are selected from it and merged over all blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.config import materialize

SCALE = 256


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows; shorter ones end with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of a block for each query, by score, then by id. `copy` tells
    different vectors of one id apart."""
    rows = rows.sort_values(["vec_id", "copy"])
    ids, copies, weights = rows["vec_id"].to_numpy(), rows["copy"].to_numpy(), matrix(queries["vector"])
    own = list(zip(queries["vec_id"].to_numpy(), queries["copy"].to_numpy()))
    block = matrix(rows["vector"]).T
    postings = [(np.flatnonzero(term), term[term != 0]) for term in block]
    found = []
    for at in range(0, len(own), 16):
        part = weights[at : at + 16]
        scores = np.zeros((len(part), len(ids)), np.int64)
        for asked, (places, values) in zip(part.T, postings):
            if len(places) == len(ids):
                scores += asked[:, None] * values
            else:
                scores[:, places] += asked[:, None] * values
        for (query, copy), line in zip(own[at : at + 16], scores):
            others = (ids != query) | (copies != copy)
            line, names, which = line[others], ids[others], copies[others]
            if len(line) > k:  # all rows that tie with the k-th stay until the ids decide
                near = np.flatnonzero(line >= np.partition(line, len(line) - k)[len(line) - k])
                line, names, which = line[near], names[near], which[near]
            order = np.lexsort((which, names, -line))[:k]
            found.append((np.full(len(order), query), np.full(len(order), copy), names[order], which[order], line[order]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
    return pd.DataFrame(dict(zip(("query_id", "query_copy", "vec_id", "copy", "score"), columns)))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = 4096, row_block: int = 16384
) -> DataFrame:
    """The k rows of `vectors` (vec_id, embedding) with the highest integer inner product with
    each query, but for the query itself: query_id, rank, vec_id, score.

    Components are scaled by 256 and rounded down. Vectors that are null or
    hold null or non-finite components take no part, nor do rows without vec_id. Rows that
    repeat both vec_id and vector count once; different vectors of one vec_id are rows of their own, and
    each that is a query has its own k results. Scores follow the arithmetic of 64-bit integers. Blocks
    have a bounded number of rows whatever the size of the table."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    valid = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    own = valid.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").distinct()
    own = materialize(own.select("vec_id", F.xxhash64("embedding").alias("copy"), scaled.alias("vector"), is_query.alias("asks")))
    size = own.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    row_blocks, query_blocks = -(-size.rows // row_block) or 1, -(-size.queries // query_block) or 1

    def dealt(df: DataFrame, blocks: int, mine: str, partners: int, other: str) -> DataFrame:
        df = df.withColumn(mine, F.pmod(F.xxhash64("vec_id", "copy"), F.lit(blocks)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(partners - 1))))

    asked = dealt(own.where("asks").select("vec_id", "copy", "vector"), query_blocks, "qb", row_blocks, "rb")
    rows = dealt(own.select("vec_id", "copy", "vector"), row_blocks, "rb", query_blocks, "qb")
    found = asked.groupBy("qb", "rb").cogroup(rows.groupBy("qb", "rb")).applyInPandas(
        lambda q, r: best_of_block(q, r, k), "query_id long, query_copy long, vec_id long, copy long, score long"
    )
    order = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id", "copy")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
