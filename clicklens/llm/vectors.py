"""Near copies among embeddings by Euclidean p-stable hashing.

Each vector, scaled to length one, is projected on random normal directions; the
projections are shifted, divided by a width and rounded down. Vectors at a small distance agree
in all projections of at least one of several tables with high probability.
Vectors that meet in a bucket are compared by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm.buckets import compare_tiles, pairs, tiles
from clicklens.llm.components import connected_components, stars
from clicklens.llm.search import usable
from clicklens.llm.tables import map_batches
from clicklens.llm.words import mix

#: With these, a pair at cosine 0.93 is found with a chance of 97 %, one at 0.95 with 99 %.
TABLES = 20
PROJECTIONS = 8
WIDTH = 1.5


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of any lengths as rows of length one, ended with zeros, and their numbers of components."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of extreme values leave the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), sizes


def table_codes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit code of each vector in each table."""
    directions = np.stack([np.random.default_rng(d).normal(size=TABLES * PROJECTIONS) for d in range(rows.shape[1])])
    shift = np.random.default_rng(2**31).uniform(0, WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((rows @ directions + shift) / WIDTH).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    codes = np.broadcast_to(np.arange(TABLES, dtype=np.uint64), cells.shape[:2])
    for k in range(PROJECTIONS):
        codes = mix(codes * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k].view(np.uint64))
    return codes.view(np.int64)


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, part_rows: int = 2048) -> DataFrame:
    """For every row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Only vectors with equal, non-null labels and equal numbers of components are linked. Null, empty and zero vectors and
    those with null or non-finite components have no links. Equal vectors are compared
    once and count as that many links. kept marks the smallest vec_id of a component. Rows without vec_id are left
    out, since neither links nor components could name them."""
    zero = F.forall("embedding", lambda x: x == 0)
    own = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "label", "embedding")
    valid = usable(F.col("embedding")) & F.coalesce(~zero, F.lit(False)) & F.col("label").isNotNull()
    distinct = own.where(valid).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    # A repeated vec_id can have several vectors; each needs a key of its own.
    points = materialize(distinct.withColumn("key", F.xxhash64("label", "embedding")))

    def coded(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = table_codes(unit_rows(batch.column(2))[0])
        salt = mix(batch.column(1).to_numpy().view(np.uint64))[:, None]
        bucket = mix(codes.view(np.uint64) ^ salt).view(np.int64).ravel()
        return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(np.repeat(batch.column(0).to_numpy(), TABLES))], ["bucket", "id"])

    def linked(table: pa.Table, run: np.ndarray, apart: np.ndarray) -> pa.RecordBatch:
        rows, sizes = unit_rows(table.column("embedding").combine_chunks())
        codes, bucket = table_codes(rows), table.column("bucket").to_numpy()
        salt = mix(table.column("salt").to_numpy().view(np.uint64))[:, None]
        codes = mix(codes.view(np.uint64) ^ salt).view(np.int64)
        first = (codes == bucket[:, None]).argmax(1)  # the table of this bucket
        label, keys, copies = (table.column(c).to_numpy() for c in ("salt", "id", "copies"))
        links, found = np.zeros(len(rows), np.int64), [(keys[:0], keys[:0])]
        for a, b in pairs(run, apart):
            near = (np.einsum("ij,ij->i", rows[a], rows[b]) >= least_cosine) & (label[a] == label[b]) & (sizes[a] == sizes[b])
            a, b = a[near], b[near]
            # A pair counts in the first table in which it meets.
            new = (codes[a] == codes[b]).argmax(1) == first[a]
            a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(links)).astype(np.int64) + np.bincount(b, copies[a], len(links)).astype(np.int64)
            if len(a):
                found = [stars(*map(np.concatenate, zip(*found, (keys[a], keys[b]))))]
        some = np.flatnonzero(links)
        counted, hung = found[0]
        columns = [np.append(keys[some], counted), np.append(links[some], np.zeros(len(counted), int)), np.append(keys[some], hung)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "root"])

    salted = points.select("key", F.xxhash64("label", F.size("embedding")).alias("salt"), "embedding", "copies")
    members = map_batches(salted.select("key", "salt", "embedding"), coded, "bucket long, id long")
    dealt = tiles(members, part_rows).join(salted.withColumnRenamed("key", "id"), "id")
    found = materialize(compare_tiles(dealt, linked, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).select("id", F.col("root"))
    grouped = (
        points.select(F.col("id").alias("low"), "copies", "label", "embedding", F.col("key").alias("id"))
        .join(links, "id", "left")
        .join(roots, "id", "left")
        .withColumn("root", F.coalesce("root", "id"))
    )
    # Written, so that Spark can split a very large component in the join.
    grouped = materialize(grouped)
    lowest = materialize(grouped.groupBy("root").agg(F.min("low").alias("component_id")))
    counted = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    result = grouped.join(lowest, "root").select(F.col("id").alias("key"), counted, "component_id")
    keyed = own.withColumn("key", F.when(valid, F.xxhash64("label", "embedding")))
    joined = keyed.join(result, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))
