"""Sentencepiece ids of whole texts and the texts decoded from them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tokens import PieceTokenizer

#: Texts whose new words are encoded together.
TOGETHER = 256


def coded(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens, ids (joined by commas) and decoded text for every row of docs (doc_id,
    text; null text: empty). `model` is the content of a model file. Other columns are not read."""
    return _mapped(docs, model, "ids string, decoded string", lambda text: text)


def digests(docs: DataFrame, model: bytes) -> DataFrame:
    """As :func:`coded`, with ids_sha256 and decoded_sha256, the hashes of both texts, in their place."""
    return _mapped(docs, model, "ids_sha256 string, decoded_sha256 string", lambda text: hashlib.sha256(text.encode()).hexdigest())


def _mapped(docs: DataFrame, model: bytes, columns: str, shown) -> DataFrame:
    names = ["doc_id", "n_tokens", *(c.split()[0] for c in columns.split(", "))]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(model)
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                found = tokenizer.round_trips([t or "" for t in batch.column(1).to_pylist()])
                rows = zip(*((n, shown(ids), shown(text)) for n, ids, text in found))
                arrays = [pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, f"doc_id long, n_tokens long, {columns}")
