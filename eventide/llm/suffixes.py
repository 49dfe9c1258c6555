"""Remove long passages that occur more than once, found with suffix arrays."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import STEP, mixed, powers, slices, stored, table, text_bytes

#: Anchors are hashes of so many bytes: long enough to recur only where a passage does.
GRAM = 100
#: Text of one suffix array, in bytes.
SHARD_BYTES = 1 << 20
#: So many pieces of one anchor are compared in one place; those of a more frequent one are spread (``string_keys``).
ANCHOR_PIECES = 1000
#: A longer text is searched for anchors in pieces of this size (positions take 24 bits).
PIECE_BYTES = 8 << 20
#: Shorter ones are searched together, so many bytes at a time.
CACHED_BYTES = 64 << 10

BYTE_CODES = mixed(np.arange(1, 257))
PLACE = np.uint64((1 << 24) - 1)


def few_runs(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put runs together where one anchor follows itself, as in a text that says a few words over and over.

    The first run stays as it is, so that such an anchor always has two places. Of runs that have the same text as the
    one right before them, byte for byte, one stays and tells how many bytes further the last of them begins. Others
    become longer runs, of about ``length`` strings. ``begins`` says where each run's text begins, so that equal texts get
    equal runs. Returns the runs that stay, where each ends now, and how far on its copies go.
    """
    size = last - first + 1
    again = np.append(False, (anchor[1:] == anchor[:-1]) & (first[1:] == last[:-1] + 1))
    copy = again & np.append(False, size[1:] == size[:-1])
    for by in np.unique(size[copy]):
        runs = np.flatnonzero(copy & (size == by))
        begin = first[runs[0]] - by
        part = data[begin: last[runs[-1]] + length]
        differ = np.append(0, np.cumsum(part[by:] != part[:-by]))
        at = first[runs] - by - begin
        copy[runs] = differ[at + by + length - 1] == differ[at]
    other, block = again & ~copy, (first - begins) // length
    joins = copy[1:] & copy[:-1] | other[1:] & other[:-1] & (block[1:] == block[:-1])
    kept = np.flatnonzero(np.append(True, ~joins))
    final = np.append(kept[1:], len(first)) - 1
    return kept, np.where(copy[kept], last[kept], last[final]), np.where(copy[kept], first[final] - first[kept], 0)


def anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Assign each string of ``length`` bytes to the short gram in it that has the smallest hash.

    Equal strings choose equal grams, wherever they are; ``length`` must be above ``GRAM``. Returns runs of neighbouring strings with the same
    anchor: text number, first and last start in the text, how far on copies of the run go (``few_runs``), and the anchor's hash.
    """
    n, window = len(data), length - GRAM + 1
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[data] * powers(n)))
    grams = (sums[GRAM:] - sums[:-GRAM]) * powers(n - GRAM + 1, back=True)
    grams ^= grams >> np.uint64(32)
    grams *= STEP
    low, width = grams & ~PLACE | np.arange(len(grams)).astype(np.uint64), 1
    while 2 * width <= window:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    count = n - length + 1
    low = np.minimum(low[:count], low[window - width: window - width + count])
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.flatnonzero(text[:count] == text[length - 1:])
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    anchor = (low[at] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(at) != 1)))
    last = np.append(new[1:], len(at)) - 1
    first, last, code = at[new], at[last], grams[anchor[new]]
    kept, last, more = few_runs(data, first, last, code, starts[text[first]], length)
    first, of = first[kept], text[first[kept]]
    return of, first - starts[of], last - starts[of], more, code[kept]


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, which sorts as they do; zeros follow the text."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k: k + len(text)]
    return out


def suffix_array(words: np.ndarray) -> np.ndarray:
    """All positions sorted by the bytes that follow them, by Larsson and Sadakane's refinement.

    Positions start in groups that agree in eight bytes. Each pass sorts the groups that are still open by
    the group of the position as far on as the agreement reaches, which doubles it. Sorting goes on to the
    end, as Kasai's rule (``common_prefixes``) holds for the full order only.
    """
    n = len(words)
    order = np.argsort(words)
    head = np.flatnonzero(np.append(True, np.diff(words[order]) != 0))
    group = np.repeat(head, np.diff(np.append(head, n)))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group, -1
    width = 8
    while True:
        sizes = np.diff(np.append(head, n))
        open_ = np.repeat(sizes > 1, sizes)
        if not open_.any():
            break
        at, of = order[open_], group[open_]
        # where the text ends the shorter suffix comes first; zeros after the end must not tie with zeros in it
        key = of << 32 | np.where(at + width < n, rank[np.minimum(at + width, n)] + width + 1, n - at)
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[open_] = at
        new = np.append(True, np.diff(key) != 0)
        place = np.flatnonzero(open_)
        group[open_] = place[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        rank[at] = group[open_]
        head = np.flatnonzero(np.append(True, np.diff(group) != 0))
        width *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, counted up to ``most``.

    Kasai's rule: the next position in the text shares at most one byte less with its own neighbour. Many
    stretches of the text are walked at once, one position of each per step.
    """
    n, steps = len(words), 256
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.append(words, np.zeros(most + 8, np.uint64))
    shared = np.zeros(n, np.int64)
    begin = np.arange(0, n, steps)
    kept = np.zeros(len(begin), np.int64)
    for step in range(min(steps, n)):
        i = begin + step
        i = i[i < n]
        j, h = before[i], np.maximum(kept[: len(i)] - 1, 0)
        h[j < 0] = 0
        active = np.flatnonzero((j >= 0) & (h < most))
        while len(active):
            differ = padded[i[active] + h[active]] ^ padded[j[active] + h[active]]
            same = np.full(len(active), 8)
            for k in range(8):
                same -= differ >= np.uint64(1 << 8 * k)
            h[active] += same
            active = active[(same == 8) & (h[active] < most)]
        h = np.minimum(h, most)
        shared[i] = h
        kept[: len(i)] = h
    return shared[order]


class Shard:
    """A suffix array over pieces of text: which strings of ``length`` bytes lie wholly in a piece, and which recur."""

    def __init__(self, pieces: list[bytes], length: int, folder: str | None = None):
        self.length = length
        self.begin = np.append(0, np.cumsum([len(p) for p in pieces]))
        text = np.frombuffer(b"".join(pieces), np.uint8)
        words = words_at(text)
        order = suffix_array(words)
        group = np.cumsum(common_prefixes(words, order, length) < length)
        whole = np.ones(len(text), bool)
        for end in self.begin[1:]:
            whole[max(0, end - length + 1): end] = False
        inside = whole[order]
        self.starts, group = order[inside], group[inside]
        first = np.append(True, np.diff(group) != 0)[: len(group)]
        self.group = np.cumsum(first) - 1
        self.first = self.starts[first]
        self.repeated = np.bincount(self.group, minlength=len(self.first)) > 1
        self.words = words
        if folder:
            words.tofile(path := os.path.join(folder, f"{len(os.listdir(folder))}"))
            self.words = np.memmap(path, np.uint64, "r")

    def compare(self, a: np.ndarray, other: Shard, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for strings of this shard at ``a`` against those of another at ``b``."""
        sign, at = np.zeros(len(a), np.int8), np.arange(len(a))
        for k in [*range(0, self.length - 7, 8), self.length - 8]:
            x, y = self.words[a[at] + k], other.words[b[at] + k]
            sign[at] = (x > y).astype(np.int8) - (x < y)
            at = at[x == y]
            if not len(at):
                break
        return sign

    def merge(self, other: Shard) -> None:
        """Look up each distinct string of this shard in the other by binary search; mark what both hold."""
        low, high = np.zeros(len(self.first), np.int64), np.full(len(self.first), len(other.first))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            above = self.compare(self.first[open_], other, other.first[middle]) > 0
            low[open_[above]], high[open_[~above]] = middle[above] + 1, middle[~above]
        near = np.flatnonzero(low < len(other.first))
        both = near[self.compare(self.first[near], other, other.first[low[near]]) == 0] if len(near) else near
        self.repeated[both] = True
        other.repeated[low[both]] = True

    def covered(self) -> Iterator[tuple[int, int, int]]:
        """Per run of repeated strings: piece number, where the run begins and where its last string ends."""
        at = np.sort(self.starts[self.repeated[self.group]])
        if not len(at):
            return
        piece = np.searchsorted(self.begin, at, side="right") - 1
        new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(piece) != 0)))
        last = np.append(new[1:], len(at)) - 1
        yield from zip(piece[new].tolist(), (at[new] - self.begin[piece[new]]).tolist(), (at[last] - self.begin[piece[new]] + self.length).tolist())


def repeats(groups: Iterator[tuple[int, list, bytes]], length: int, shard_bytes: int = SHARD_BYTES) -> Iterator[tuple[list, int, int]]:
    """From ``(anchor, owner, piece)`` sorted by anchor to the repeated ranges ``(owner, begin, end)`` of pieces.

    Equal pieces recur entirely and enter a suffix array once. Pieces of several anchors share an array; those
    of one anchor that don't fit one get several, kept in files and merged by binary search.
    """
    done: list[tuple[list, bytes]] = []  # pieces of anchors that are complete
    here: list[tuple[list, bytes]] = []  # distinct pieces of the present anchor

    def shard(rows: list[tuple[list, bytes]], folder: str | None = None) -> tuple[Shard, list[list]]:
        return Shard([p for _, p in rows], length, folder), [o for o, _ in rows]

    def marked(shards: list[tuple[Shard, list[list]]]) -> Iterator[tuple[list, int, int]]:
        for k, (one, _) in enumerate(shards):
            for other, _ in shards[:k]:
                one.merge(other)
        for one, owners in shards:
            for piece, a, b in one.covered():
                yield owners[piece], a, b

    waiting = 0
    for _, rows in groupby(groups, key=itemgetter(0)):
        seen: dict[bytes, list | None] = {}
        total, folder = 0, None
        with ExitStack() as files:
            held: list[tuple[Shard, list[list]]] = []
            for _, owner, piece in rows:
                code = hashlib.blake2b(piece, digest_size=16).digest()
                if code in seen:
                    if seen[code]:
                        yield seen[code], 0, len(piece)
                        seen[code] = None
                    yield owner, 0, len(piece)
                    continue
                seen[code] = owner
                here.append((owner, piece))
                total += len(piece)
                if total >= shard_bytes:
                    folder = folder or files.enter_context(tempfile.TemporaryDirectory(prefix="suffixes-"))
                    held.append(shard(here, folder))
                    here, total = [], 0
            if held:
                yield from marked([*held, shard(here, folder)] if here else held)
            elif len(here) > 1:  # a single text has nothing to be compared with
                done += here
                waiting += total
        here = []
        if waiting >= shard_bytes:
            yield from marked([shard(done)])
            done, waiting = [], 0
    if done:
        yield from marked([shard(done)])


def digests(text: np.ndarray, length: int) -> list[np.ndarray]:
    """Two hashes of the string of ``length`` bytes at each position, summed up from hashes of eight bytes."""
    n, span = len(text) - 7, length - 7
    words, out = words_at(text)[:n], []
    for salt in (np.uint64(0), STEP):
        sums = np.append(np.uint64(0), np.cumsum(mixed(words ^ salt) * powers(n)))
        out.append(((sums[span:] - sums[:-span]) * powers(n - span + 1, back=True)).view(np.int64))
    return out


def string_keys(pieces: list[tuple[int, int, int, int, bytes]], length: int) -> Iterator[pa.RecordBatch]:
    """From ``(c, d, a, more, piece)`` to rows that tell which strings recur anywhere: their key ``x, y`` adds up to two ``times``.

    A suffix array finds what recurs among these pieces; such ranges are rows with a key of their own. Besides, each
    distinct string is one row under its digests, however often it is here. It says where it is unless a range does.
    """
    places: dict[bytes, list[tuple[int, int, int, int]]] = {}
    for *place, piece in pieces:
        places.setdefault(piece, []).append(place)
    owners, names = list(places.values()), ["x", "y", "times", "c", "d", "begin", "end"]
    shard = Shard(list(places), length)
    copied = np.array([len(o) > 1 for o in owners])
    shard.repeated[shard.group[copied[np.searchsorted(shard.begin, shard.starts, side="right") - 1]]] = True
    x, y = (h[shard.first] for h in digests(np.frombuffer(b"".join(places), np.uint8), length))
    of = np.searchsorted(shard.begin, shard.first, side="right") - 1
    c, d, a, more = np.array([o[0] for o in owners], np.int64)[of].T
    begin = a + shard.first - shard.begin[of]
    yield pa.record_batch([x, y, 1 + shard.repeated, pa.array(c, mask=shard.repeated), d, begin, begin + length + more], names=names)
    ranges = [(c, a + begin, 2, c, d, a + begin, a + end + more) for k, begin, end in shard.covered() for c, d, a, more in owners[k]]
    if ranges:
        yield pa.record_batch([pa.array(r, pa.int64()) for r in zip(*ranges)], names=names)


def without_repeats(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES,
                    anchor_pieces: int = ANCHOR_PIECES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; matches stay within a text, may overlap and are judged on the input. Returns per
    input row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (remaining
    bytes; null if nothing was removed). Null counts as empty. Ids may repeat or be null: rows are matched by
    the digest of their text, and a text of ``length`` bytes or more that two rows share goes entirely.

    Strings are dealt to shards by an anchor in them (``anchors``), so equal ones meet in one place, and only
    anchors that occur in two places are followed up. There a suffix array finds the strings that recur.
    An anchor in more than ``anchor_pieces`` places, as in a passage that very many texts share, would fill one
    task: its pieces are spread over tasks, and Spark brings the arrays' strings together by 128-bit digests.
    """
    rows = docs.select(docs[doc_id].alias("id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text")).withColumns(
        {"c": F.xxhash64("text"), "d": F.xxhash64(F.lit(1), "text")})

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            codes = [batch.column(k).to_numpy() for k in (1, 2)]
            for first, last in slices(starts, CACHED_BYTES):
                for at in range(int(starts[first]), max(int(starts[first]) + 1, int(starts[last]) - length + 1), PIECE_BYTES):
                    to = min(int(starts[last]), at + PIECE_BYTES + length - 1)
                    cuts = starts[first: last + 1] - starts[first] if last - first > 1 else np.array([0, to - at])
                    of, a, b, more, anchor = anchors(data[at:to], cuts, length)
                    before = at - int(starts[first])
                    yield pa.record_batch([codes[0][first + of], codes[1][first + of], a + before, b + before, more, anchor.view(np.int64)], names=["c", "d", "a", "b", "more", "anchor"])

    runs = stored(rows.select("text", "c", "d").mapInArrow(runs_of, "c long, d long, a long, b long, more long, anchor long"), "anchors")
    place = F.xxhash64("c", "d", "a")
    shared = runs.groupBy("anchor").agg(F.min(place).alias("x"), F.max(place).alias("y"), (F.count("*") > anchor_pieces).alias("often")).where("x <> y").select("anchor", "often")
    run = F.struct("a", "b", "more", "anchor")
    wanted = runs.join(shared, "anchor").groupBy("c", "d").agg(F.collect_set(F.when(~F.col("often"), run)).alias("runs"), F.collect_set(F.when(F.col("often"), run)).alias("crowded"))
    copies = stored(rows.groupBy("c", "d").agg(F.count("*").alias("copies"), F.min(F.struct("id")).alias("one")), "texts")
    one = wanted.join(copies, ["c", "d"]).select(F.col("c").alias("_c"), F.col("d").alias("_d"), "copies", "runs", "crowded", F.col("one.id").alias("_id"))
    touched = stored(rows.join(one, (F.col("c") == F.col("_c")) & (F.col("d") == F.col("_d")) & F.col("id").eqNullSafe(F.col("_id"))).select(
        "c", "d", "copies", "runs", "crowded", F.col("text").cast("binary").alias("text")), "anchored-texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c, d, runs, text in zip(*(x.to_pylist() for x in batch.columns)):
                yield pa.record_batch([
                    pa.array([r["anchor"] for r in runs], pa.int64()), pa.array([c] * len(runs), pa.int64()), pa.array([d] * len(runs), pa.int64()),
                    pa.array([r["a"] for r in runs], pa.int64()), pa.array([r["more"] for r in runs], pa.int64()),
                    pa.array([text[r["a"]: r["b"] + length] for r in runs], pa.binary())], names=["anchor", "c", "d", "a", "more", "piece"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((anchor, [c, d, a, more], piece) for b in batches for anchor, c, d, a, more, piece in zip(*(x.to_pylist() for x in b.columns)))
        out: list[tuple[int, int, int, int]] = []
        for (c, d, a, more), begin, end in repeats(records, length, shard_bytes):
            out.append((c, d, a + begin, a + end + more))  # a run with copies recurs entirely, and so do they
            if len(out) == 50_000:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)], names=["c", "d", "begin", "end"])
                out = []
        if out:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)], names=["c", "d", "begin", "end"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in (row for b in batches for row in zip(*(x.to_pylist() for x in b.columns[1:]))):
            held.append(row)
            size += len(row[-1])
            if size >= shard_bytes:
                yield from string_keys(held, length)
                held, size = [], 0
        if held:
            yield from string_keys(held, length)

    def pieces(runs: str) -> DataFrame:
        return touched.where(F.size(runs) > 0).select("c", "d", runs, "text").mapInArrow(cut, "anchor long, c long, d long, a long, more long, piece binary")

    found = pieces("runs").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(find, "c long, d long, begin long, end long")
    # in order of anchors over all tasks, so that most copies of a string meet in one array
    strings = pieces("crowded").repartitionByRange("anchor", "c").sortWithinPartitions("anchor").mapInArrow(keys, "x long, y long, times long, c long, d long, begin long, end long")
    recurring = strings.withColumn("times", F.sum("times").over(Window.partitionBy("x", "y"))).where("times > 1 and c is not null")
    spans = found.union(recurring.select("c", "d", "begin", "end")).groupBy("c", "d").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, kept = [], [], []
            for spans, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                at, parts, n = 0, [], 0
                for s in spans:
                    if not n or s["begin"] > at:
                        parts.append(text[at: s["begin"]])
                        n += 1
                    at = max(at, s["end"])
                parts.append(text[at:])
                kept.append(b"".join(parts))
                runs.append(n)
                removed.append(len(text) - len(kept[-1]))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                  names=["c", "d", "n_removed", "n_spans", "kept"])

    partly = touched.where("copies = 1").join(spans, ["c", "d"]).select("c", "d", "spans", "text").mapInArrow(remove, "c long, d long, n_removed long, n_spans long, kept binary")
    n = F.octet_length("text").cast("long")
    known = copies.select("c", "d", "copies").join(partly, ["c", "d"], "left")
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return rows.select("id", "c", "d", n.alias("n_bytes"), F.sha2("text", 256).alias("text_sha256")).join(known, ["c", "d"]).select(
        F.col("id").alias("doc_id"), "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.lit("").cast("binary")).otherwise(F.col("kept")).alias("kept"), "text_sha256")


def document_remains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left once passages of 400 bytes that occur twice anywhere are gone."""
    left = without_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"))
