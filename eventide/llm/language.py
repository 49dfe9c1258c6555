"""Tell the language of texts by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import slices, table, text_bytes

#: N-grams of so many characters are counted, within words; a word's edges count as characters.
SIZES = (1, 2, 3)
#: N-grams are hashed to so many buckets (a power of two). A model row takes eight bytes for each.
BUCKETS = 1 << 15
#: The model learns from about so many rows of a language, chosen by hash; rarer languages are read whole.
ROWS_PER_LANGUAGE = 20_000
#: How often every bucket is taken to have been seen in every language beforehand.
SMOOTHING = 0.1
#: Texts are handled in blocks of about so many characters, longer ones in several.
BLOCK = 1 << 18
UNKNOWN = "und"


@lru_cache(1)
def letters() -> np.ndarray:
    """For every code point its lower case if it is a letter, else 0."""
    out = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def buckets(chars: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each character; ``BUCKETS`` where it is not within one word.

    ``chars`` holds letters, and zeros for anything else. An n-gram may begin and end with a zero, the word's edge.
    """
    n = len(chars) - size + 1
    code, inside = np.full(n, size, np.uint32), np.ones(n, bool)
    for k in range(size):
        c = chars[k: k + n]
        code = (code ^ c) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        if 0 < k < size - 1 or size == 1:
            inside &= c > 0
    if size == 2:
        inside = (chars[:-1] > 0) | (chars[1:] > 0)
    return np.where(inside, code & np.uint32(BUCKETS - 1), BUCKETS)


def blocks(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """N-grams of texts given as bytes: first text of a block, where each text of it starts, buckets, letters per text.

    Texts are separated by zeros. A text longer than ``BLOCK`` comes in several blocks, which share the
    characters that an n-gram across the cut needs, so that each n-gram is met once.
    """
    fold, most = letters(), max(SIZES)
    for first, last in slices(starts, BLOCK):
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[first:last], starts[first + 1: last + 1])]
        chars = fold[np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)]
        begin = np.append(0, np.cumsum([len(t) + 1 for t in texts]))[:-1]
        for at in range(0, len(chars), 4 * BLOCK):
            part = chars[at: at + 4 * BLOCK]
            where = begin if len(chars) <= 4 * BLOCK else np.zeros(1, np.int64)
            letter = np.add.reduceat((part > 0).astype(np.int64), where)
            for size in SIZES:
                more = chars[at: at + 4 * BLOCK + size - 1]
                if len(more) >= size:
                    found = buckets(more, size)
                    # every text keeps a place, also one at the end that is too short for the n-gram
                    yield first, where, np.append(found, np.full(max(0, len(part) - len(found)), BUCKETS)), letter if size == most else np.zeros_like(letter)


def sample(labelled: DataFrame, rows: dict[str, int], rows_per_language: int) -> DataFrame:
    """Rows ``(key, lang, text)`` thinned by the hash of their key to about so many per language.

    ``rows`` is how many each language has; with one row per language that table is small enough to broadcast.
    """
    rates = labelled.sparkSession.createDataFrame([(lang, rows_per_language / n) for lang, n in rows.items()], "_lang string, rate double")
    chance = F.pmod(F.xxhash64("key", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(F.broadcast(rates), F.col("lang") == F.col("_lang")).where(chance < F.col("rate")).select("lang", "text")


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Learn from rows ``(key, lang, text)``: the languages in order, and a matrix of log-probabilities.

    Row ``k`` holds the log-probability of each n-gram bucket in language ``k``, a zero for n-grams that don't
    count and, last, the log-share of the language among all rows. The driver gets at most one number per language
    and bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                data, starts = text_bytes(batch.column(1).filter(pa.array(langs == lang)))
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                for _, _, found, _ in blocks(data, starts):
                    total += np.bincount(found, minlength=BUCKETS + 1)
        for lang, total in totals.items():
            at = np.flatnonzero(total[:BUCKETS])
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])], names=["lang", "bucket", "n"])

    shares = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(shares)
    found = sample(labelled, shares, rows_per_language).mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros((len(langs), BUCKETS))
    seen[np.searchsorted(langs, found["lang"].to_numpy(str)) if len(found) else [], found["bucket"].to_numpy(int)] = found["n"]
    seen += SMOOTHING
    model = np.zeros((len(langs), BUCKETS + 2))
    model[:, :BUCKETS] = np.log(seen / seen.sum(1, keepdims=True))
    model[:, -1] = np.log([shares[x] / sum(shares.values()) for x in langs])
    return langs, model


def predict(docs: DataFrame, langs: list[str], model: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of every text and its probability: ``doc_id``, ``lang_pred``, ``score`` per input row.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if no language is known.
    Texts are read whole, row by row: repeated rows and ids give equal results, other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast((langs, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, model = known.value
        names = np.array([*langs, UNKNOWN], object)
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            total = np.repeat(model[:, -1:], len(batch), axis=1)
            letter = np.zeros(len(batch), np.int64)
            for first, where, found, count in blocks(data, starts):
                part = slice(first, first + len(where))
                letter[part] += count
                for k in range(len(langs)):
                    total[k, part] += np.add.reduceat(model[k][found], where)
            if len(langs):
                best = np.where(letter > 0, total.argmax(0), len(langs))
                score = np.where(letter > 0, 1 / np.exp(total - total.max(0)).sum(0), 0.0)
            else:
                best, score = np.zeros(len(batch), int), np.zeros(len(batch))
            yield pa.record_batch([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the ids, which the model does not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """The language of every document, learnt from ``lang`` of the documents that are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` per row; see ``predict`` for odd texts. Rows without
    a language are predicted like the others but not learnt from.
    """
    labelled = docs.where(~held_out()).where("lang is not null and text is not null").select(F.col("doc_id").alias("key"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    langs, model = fit(labelled, rows_per_language)
    return predict(docs, langs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identified(table(spark, data_dir, "documents"))
