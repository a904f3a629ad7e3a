"""The text operators applied to the tables of a data folder.

Each function reads whole tables below `data_dir` (documents, labels,
embeddings) and returns the full result. Vocabulary files come from the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm import language, packing, passages, personal_data, pieces, quality, scoring, search, simhash, spelling, toxicity, vectors, whitening
from clicklens.llm.tokens import tokenizer_file


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are connected by steps of up to three bits."""
    return simhash.near_copies(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.learn(docs, table(spark, data_dir, "labels")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    docs = table(spark, data_dir, "documents")
    return language.identify(docs, language.learn(docs))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of at least 0.93."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return search.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, as tokens, in sequences of 4096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and hash of every document's sentencepiece ids, and the hash of the text decoded from them."""
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    return pieces.digests(table(spark, data_dir, "documents"), model)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, data_dir, "documents")
    return personal_data.find(docs, personal_data.learn(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = table(spark, data_dir, "documents")
    return quality.score(docs, quality.learn(docs, table(spark, data_dir, "labels")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return passages.passage_digests(table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with the more frequent word that each may be a slip of. Every 31st word of a
    document, chosen by a checksum, loses a letter, so that there are slips to find."""
    words = spelling.vocabulary(table(spark, data_dir, "documents"), slip_every=31)
    return spelling.spelling_forms(materialize(words))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the sixteen leading principal components, each scaled to variance one."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a language model learned from nine tenths of them."""
    return scoring.score_texts(table(spark, data_dir, "documents"))
