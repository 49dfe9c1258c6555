"""Score texts for toxicity after undoing the disguises of words: digits for letters, spacing, repetition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import slices, stored, table, text_bytes

#: Letters that a digit or sign may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t", "|": "l"}
#: The classifier learns from at most so many labelled rows, chosen by hash.
TRAINING_ROWS = 50_000
#: It knows at most so many word beginnings, the most telling ones.
LEXICON_SIZE = 4096
#: How many documents of average toxicity each word beginning is taken to have been seen in beforehand.
PRIOR_ROWS = 8.0
THRESHOLD = 0.3
#: Of a word its beginnings of so many bytes are looked up; a shorter word as a whole, with a space after it.
PREFIXES = (4, 5, 6)
#: What reading a sign as a letter and starting a word without a space cost, as logarithms of their odds.
SUBSTITUTED, BROKEN = 1.0, 2.0
#: So many readings of a disguised stretch are followed at a time.
BEAM = 12
#: Marks a word beginning that a text holds more than once.
AGAIN = 1 << 60

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.isin(np.arange(256), np.arange(97, 123))
WORD = LETTER | (np.arange(256) >= 128)
SIGN = np.isin(np.arange(256), [ord(c) for c in LEET])
DIGIT = np.isin(np.arange(256), np.arange(48, 58))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CODE = np.where(LETTER, np.arange(256) - 96, 0)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of four characters occurs in all texts; 27 symbols, the letters and anything else."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 4, np.int64)
        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            for first, last in slices(starts, 2 << 20):
                c = CODE[LOWER[data[starts[first]: starts[last]]]]
                total += np.bincount(((c[:-3] * 27 + c[1:-2]) * 27 + c[2:-1]) * 27 + c[3:], minlength=27 ** 4) if len(c) > 3 else 0
        at = np.flatnonzero(total)
        yield pa.record_batch([at, total[at]], names=["run", "n"])

    sums = docs.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()  # at most 27^4 rows
    out = np.zeros(27 ** 4)
    out[sums["run"]] = sums["n"]
    return out


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a character after three others, smoothed by the probability after two."""
    by_two = counts.reshape(27, -1, 27).sum(0) + 0.1
    by_two /= by_two.sum(1, keepdims=True)
    by_three = counts.reshape(27, 27 * 27, 27) + 5 * by_two
    return np.log(by_three / by_three.sum(2, keepdims=True)).reshape(27 ** 3, 27).astype(np.float32)


def restored(token: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised stretch of text, in lower case and with words apart.

    Each character spans edges of a lattice: one for every letter it may stand for, which costs
    ``SUBSTITUTED``, and one for a sign that means itself and so parts two words. A run of one letter is read as one
    or two of it. Separators are skipped, and a word may begin at any letter at the price of ``BROKEN``. Viterbi's
    algorithm keeps the best path for every three last letters, of these the ``BEAM`` best.
    """
    runs: list[list] = []
    for c in token.lower():
        if "a" <= c <= "z" or c in LEET:
            if runs and runs[-1][0] == c:
                runs[-1][1] += 1
            else:
                runs.append([c, 1])
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for c, n in [*runs, ["", 1]]:
        edges = [(" ", 0.0)]
        if c:
            cost = SUBSTITUTED if c in LEET else 0.0
            plain = [(x * k, cost) for x in LEET.get(c, c) for k in ((1,) if n == 1 else (1, 2))]
            edges = plain + [(" " + x, cost + BROKEN) for x, cost in plain] + ([(" ", 0.0)] if c in LEET else [])
        paths: dict[int, tuple[float, tuple | None]] = {}
        for state, (score, before) in best.items():
            for edge, cost in edges:
                at, total = state, score - cost
                for x in edge:
                    code = ord(x) - 96 if x != " " else 0
                    if code or at % 27:  # a break after a break is no event
                        total += float(model[at, code])
                        at = at % 729 * 27 + code
                if at not in paths or total > paths[at][0]:
                    paths[at] = (total, (before, edge))
        best = paths if len(paths) <= BEAM else dict(sorted(paths.items(), key=lambda p: -p[1][0])[:BEAM])
    parts, path = [], max(best.values(), key=lambda p: p[0])[1]
    while path:
        path, edge = path
        parts.append(edge)
    return " ".join("".join(reversed(parts)).split())


def disguised(data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges that may hold a disguised word: signs among letters, a letter three times, or lone letters in a row."""
    if len(data) < 4:
        return []
    low = np.append(LOWER[data], [32, 32, 32]).astype(np.uint8)
    letter, sign = LETTER[low], SIGN[low]
    gap = np.zeros(len(data) + 1, bool)
    gap[starts] = True
    n = len(data)
    inside = sign[:n] & letter[1: n + 1] | letter[:n] & (sign & DIGIT[low])[1: n + 1]
    tripled = letter[:n] & (low[:n] == low[1: n + 1]) & (low[:n] == low[2: n + 2])
    at = np.flatnonzero(inside | tripled)
    found = set()
    if len(at):
        spaces = np.flatnonzero(SPACE[data])
        begins, ends = np.union1d(spaces + 1, starts), np.union1d(spaces, starts)
        begin, end = begins[np.searchsorted(begins, at, side="right") - 1], ends[np.searchsorted(ends, at, side="right")]
        found.update((a, b) for a, b in zip(begin.tolist(), end.tolist()) if b - a >= 4)
    part = letter | sign | DIGIT[low] | (low >= 128)
    lone = np.flatnonzero((letter | sign)[:n] & ~(np.append(False, part[: n - 1]) & ~gap[:n]) & ~(part[1: n + 1] & ~gap[1: n + 1]))
    if len(lone) > 3:
        ends = np.flatnonzero(np.append(np.diff(lone) != 2, True) | np.append(gap[lone[1:]] | gap[lone[1:] - 1], True))
        begins = np.append(0, ends[:-1] + 1)
        found.update((int(lone[a]), int(lone[b]) + 1) for a, b in zip(begins, ends) if b - a >= 3 and letter[lone[a: b + 1]].sum() >= 2)
    return sorted(found)


def packed(word: bytes) -> int:
    return int.from_bytes(word, "little")


def beginnings(data: np.ndarray, starts: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Beginnings of 4 to 6 bytes of all words and shorter words, as written and as restored: (text number, packed bytes).

    Each is listed once per text, and a second time with ``AGAIN`` set if the text repeats it.
    """
    low = np.append(LOWER[data], np.full(8, 32, np.uint8)).astype(np.uint8)
    word = WORD[low]
    edge = np.zeros(len(low) + 1, bool)
    edge[starts] = True
    at = np.flatnonzero(word[:len(data)] & (~np.append(False, word[:-1])[:len(data)] | edge[:len(data)]))
    text = np.searchsorted(starts, at, side="right") - 1
    code, whole = np.zeros(len(at), np.int64), np.ones(len(at), bool)
    texts, codes = [], []
    for k in range(max(PREFIXES)):
        inside = word[at + k] & (~edge[at + k] if k else True)
        if 0 < k < min(PREFIXES):
            ended = whole & ~inside
            texts.append(text[ended])
            codes.append(code[ended] | 32 << 8 * k)
        whole &= inside
        code |= low[at + k].astype(np.int64) << 8 * k
        if k + 1 in PREFIXES:
            texts.append(text[whole])
            codes.append(code[whole])
    extra = []
    for a, b in disguised(data, starts):
        written = data[a:b].tobytes().decode("utf-8", "ignore")
        t = int(np.searchsorted(starts, a, side="right")) - 1
        for reading in set(restored(written, model).split()) - set(written.lower().split()):
            extra += [(t, packed(reading[:k].encode())) for k in PREFIXES if len(reading) >= k] or [(t, packed(reading.encode() + b" "))]
    if extra:
        t, c = np.array(extra, np.int64).T
        texts.append(t)
        codes.append(c)
    text, code = np.concatenate(texts), np.concatenate(codes)
    order = np.lexsort((text, code))
    text, code = text[order], code[order]
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(code) != 0))[: len(text)])
    again = new[np.diff(np.append(new, len(text))) > 1]
    return np.append(text[new], text[again]), np.append(code[new], code[again] | AGAIN)


def lexicon(labelled: DataFrame, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from ``(text, toxic)`` which word beginnings tell a toxic text.

    Returns the beginnings in order, the share of toxic texts among those with each one (drawn towards the
    overall share where it is rare), and the overall share.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last in slices(starts):
                t, c = beginnings(data[starts[first]: starts[last]], starts[first: last + 1] - starts[first], model)
                word, at = np.unique(c, return_inverse=True)
                bad = toxic[first + t]
                yield pa.record_batch([word, np.bincount(at, minlength=len(word)), np.bincount(at, bad, len(word)).astype(np.int64)], names=["word", "n", "bad"])

    n, bad = labelled.agg(F.count("*"), F.sum("toxic")).first()
    share = (bad or 0) / n if n else 0.0
    told = (F.col("bad") + PRIOR_ROWS * share) / (F.col("n") + PRIOR_ROWS)
    words = labelled.mapInArrow(count, "word long, n long, bad long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    best = words.withColumn("told", told).where(F.col("told") > 2 * share).orderBy(F.desc("told"), "word").limit(LEXICON_SIZE).toPandas().sort_values("word")
    return best["word"].to_numpy(np.int64), best["told"].to_numpy(float), share


def evidence(rows: DataFrame, model: np.ndarray, words: np.ndarray, told: np.ndarray, share: float, field: int | None = None) -> DataFrame:
    """Per row ``(id, text)``: the log-odds that its most telling word beginning gives.

    With ``field`` the id is a struct and holds the text in that place, so that no text is sent twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1) if field is None else batch.column(0).field(field))
            out = np.full(len(batch), share / 10 + 1e-6)
            for first, last in slices(starts) if len(words) else ():
                t, c = beginnings(data[starts[first]: starts[last]], starts[first: last + 1] - starts[first], model)
                at = np.minimum(np.searchsorted(words, c), len(words) - 1)
                hit = words[at] == c
                np.maximum.at(out, first + t[hit], told[at[hit]])
            yield pa.record_batch([batch.column(0), pa.array(np.log(out / (1 - out)))], names=["id", "evidence"])

    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, evidence double")


def calibration(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on one variable, with a light penalty on the slope."""
    if len(x) == 0 or toxic.min() == toxic.max():
        return 0.0, 1.0
    w, both = np.array([0.0, 1.0]), np.stack([np.ones(len(x)), x], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(both @ w, -30, 30)))
        slope = both.T @ (p - toxic) + [0, 0.1 * (w[1] - 1)]
        w = w - np.linalg.solve((both * (p * (1 - p))[:, None]).T @ both + np.diag([1e-3, 0.1]), slope)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS, whole: bool = False) -> DataFrame:
    """Score every text from 0 to 1 for toxicity; returns ``doc_id`` and ``score`` per input row.

    With ``whole`` the first column is ``row``, a struct of all columns, so that a filter needs no join.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1; others and null ids are skipped). The character
    model counts all texts; the classifier learns from at most ``training_rows`` of the labels, three quarters for
    the word beginnings and one for turning their evidence into a probability. A text is judged by its most
    telling word beginning, as written or restored; one without any, null and empty texts included, scores
    low. Repeated rows are scored alike; without labels all scores are low.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    model = language_model(letter_counts(rows.select("text")))
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("double").alias("toxic"))
    chosen = stored(known.orderBy(F.xxhash64("_id"), "_id").limit(training_rows), "training-labels")
    training = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    aside = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0
    words, told, share = lexicon(training.where(~aside).select("text", "toxic"), model)
    sample = evidence(training.where(aside).select("toxic", "text"), model, words, told, share).toPandas()  # at most the training rows
    a, b = calibration(sample["evidence"].to_numpy(), sample["id"].to_numpy())
    asked = docs.select(F.struct("*").alias("row")) if whole else rows
    return evidence(asked, model, words, told, share, docs.columns.index(text) if whole else None).select(F.col("id").alias(asked.columns[0]), (1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.col("evidence"))))).alias("score"))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the ids, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` learnt without the held-out quarter of the labels, with the decision at the usual threshold."""
    found = score(docs, labels.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels."""
    return scored(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
