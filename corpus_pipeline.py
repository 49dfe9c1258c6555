"""Turn raw documents into token files for training: filter, deduplicate, mix and encode.

``run(spark, data_dir)`` takes the documents through all ``STAGES``. Each stage is a function of
``(spark, docs, data_dir)``; its result is written as Parquet and read back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, exact, mixing, ngrams, toxicity
from eventide.llm.common import stored, table


def _only(docs: DataFrame, kept: DataFrame, digest: str) -> DataFrame:
    """One row of ``docs`` for each ``doc_id`` and text digest in ``kept``.

    ``digest`` is the SQL for it. Ids may repeat or be null, so the text takes part; rows equal in both are reduced before they are shuffled.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63))).alias("id")
    rows = docs.select(doc_id, F.expr(digest).alias("digest"), F.struct("*").alias("row")).dropDuplicates(["id", "digest"])
    return rows.join(kept.select(doc_id, "digest"), ["id", "digest"], "left_semi").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the labels of the other three quarters of all ids teach the scorer."""
    labels = table(spark, data_dir, "labels").where(~toxicity.held_out())
    return toxicity.score(docs, labels, whole=True).where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text keep the one with the largest id."""
    kept = exact.duplicates(docs).where("kept").withColumnRenamed("text_sha256", "digest")
    return _only(docs, kept, "sha2(ifnull(string(text), ''), 256)")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by at least 80 % common five-word shingles keep the one with the smallest id."""
    kept = ngrams.jaccard_join(docs, words=5, percent=80).where("kept").withColumnRenamed("text_hash", "digest")
    return _only(docs, kept, "xxhash64(ifnull(string(text), ''))")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that a source's share follows the square root of its size."""
    return mixing.mix(docs, mixing.tempered_weights(docs)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode(docs, bpe.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
