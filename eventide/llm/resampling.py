"""Draw documents that look like a target text collection: importance resampling over hashed word n-grams."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import stored, table
from eventide.operators.scan import Scan, ordered_scan

BUCKETS = 10_000
#: Lower-cases A-Z and blanks every ASCII byte that is neither a letter nor a digit; bytes of other characters stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Long texts are split into words in pieces of about so many bytes.
PIECE_BYTES = 1 << 20


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Hash buckets of all runs of one to three words of a text, in pieces with their number of words.

    The checksum of a run goes on from that of the run without its last word. A piece starts with the last two words
    of the one before, so runs across the cut are met as well, and once.
    """
    text, before, at = text.translate(WORD_BYTES), [], 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        known, at, before = len(before), end, words[-2:]
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        runs = one[known:] + two[max(0, known - 1):] + three[max(0, known - 2):]
        yield len(words) - known, np.array(runs, np.uint32) % BUCKETS


def totals(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of a one-column table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, found in features(text.as_py() or b""):
                    total.update(found.tolist())
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())], names=["bucket", "n"])

    sums = texts.select(texts[0].cast("string").cast("binary")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # at most one per bucket
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much an occurrence of each bucket speaks for the target: thousandths of the log-ratio of its shares."""
    s_all, t_all = float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (s_all + BUCKETS) / ((float(s) + 1) * (t_all + BUCKETS)))) for s, t in zip(source, target)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Weigh every document by its likeness to the ``target`` texts and draw some at random by these weights.

    A document's weight sums the gains of its features, all runs of one to three words. Adding Gumbel noise from
    ``seed`` and the id and taking the highest scores draws ``percent`` of the documents with at least ``least_words``
    words, without replacement. Returns per row ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from
    1; null if not drawn). Null and empty texts have no features; documents with a null id come first among ties,
    repeated rows count as documents of their own. Other columns are ignored.

    Only bucket totals reach the driver. Ranks come from a distributed scan over the scores, never from one task.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").cast("binary").alias("text"))
    gain = docs.sparkSession.sparkContext.broadcast(gains(totals(docs.select(docs[text])), totals(target.select(target[target_text]))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, len(batch)), np.int64)
            for k, text in enumerate(batch.column(1)):
                for words, found in features(text.as_py() or b""):
                    out[:, k] += words, len(found), gain.value[found].sum()
            yield pa.record_batch([batch.column(0), *map(pa.array, out)], names=["doc_id", "words", "n_features", "weight"])

    weighed = rows.mapInArrow(weigh, f"doc_id {rows.schema[0].dataType.simpleString()}, words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = stored(weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("words") < least_words).alias("short")), "weights")
    drawn = percent * scored.where("not short").count() // 100
    ranked = ordered_scan(scored.withColumn("_low", -F.col("score")), ["short"], ["_low", "doc_id"], [Scan("rank", "count")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(~F.col("short") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark texts, and the order in which they are drawn."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
