"""Join documents whose word n-grams overlap: search keys form small groups, then signature trees find the links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import STEP, components, local_roots, mixed, powers, slices, stored, table, text_bytes

#: Texts that should link but share no key: at most one such pair in so many.
MISSED = 1e-7
#: A tree holds about so many sets; larger groups are split.
BLOCK_SETS = 2000
FAN_OUT = 8
SIGNATURE_WORDS = 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER_CODES = mixed(np.arange(1, 257))[LOWER]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words before each text.

    A word is a run of bytes other than ASCII white space; A to Z count as lower case. Its hash is a polynomial
    in its bytes, taken from running sums, so one pass serves all words.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[starts] = True
    begin = np.flatnonzero(inside & (edge[:n] | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    sums = np.append(np.uint64(0), np.cumsum(LOWER_CODES[data] * powers(n)))
    return mixed((sums[end] - sums[begin]) * powers(n, back=True)[begin] + (end - begin).astype(np.uint64)), np.searchsorted(begin, starts)


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words, or of all its words if fewer."""
    hashes, first = word_hashes(data, starts)
    if len(hashes) >= words:
        runs = np.zeros(len(hashes) - words + 1, np.uint64)
        for k in range(words):
            runs = runs * STEP + hashes[k: len(hashes) - words + 1 + k]
        runs = mixed(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(runs[a: b - words + 1])
        elif b > a:
            run = np.uint64(b - a)
            for h in hashes[a:b]:
                run = np.uint64((int(run) * int(STEP) + int(h)) & (2 ** 64 - 1))
            yield mixed(np.array([run]))
        else:
            yield np.zeros(0, np.uint64)


def identity(shingles: np.ndarray) -> int:
    """A number that stands for a set."""
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).astype(np.int64)[0])


def key_shape(percent: int) -> tuple[int, int]:
    """How many keys a set gets and how many minima each one combines, for a wanted similarity.

    Two sets agree in one minimum with a chance equal to their similarity. Keys of several minima keep texts
    apart that only share a passage; their number makes a missed link as rare as ``MISSED``.
    """
    minima = max(1, min(8, round(-1.1 / math.log(percent / 100)))) if percent < 100 else 1
    return math.ceil(math.log(MISSED) / math.log1p(-min((percent / 100) ** minima, 1 - 1e-9))), minima


def search_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key per row of ``factors``: a hash of the smallest shingles in as many random orders as it has columns."""
    low = np.full(factors.size, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 2000):
        order = shingles[k: k + 2000, None] * factors.ravel()
        low = np.minimum(low, (order ^ (order >> np.uint64(29))).min(0))
    keys = np.arange(len(factors)).astype(np.uint64)
    for column in low.reshape(factors.shape).T:
        keys = mixed(keys * STEP + column)
    return keys


def star(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key; returns the order, where each key begins, and per row the smallest node of its key."""
    order = np.lexsort((node, key))
    new = np.append(True, np.diff(key[order]) != 0)[: len(order)]
    return order, new, node[order][new][np.cumsum(new) - 1]


def overlapping(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """For each set the smallest index it can reach over pairs of the wanted similarity.

    A signature tree holds for each node the union of its sets' bitmaps and the range of their sizes. Two
    trees (here one with itself) are walked together, level by level; a pair of nodes goes on only if some
    pair of sets below it could overlap enough, and if these are not all connected already. ``side`` is 1 or 2
    for sets that are only compared with the other side, and 3 for sets compared with all.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    side = np.full(n, 3) if side is None else side
    order = np.lexsort((size, [int(s[0]) for s in sets], side))  # sets that share their smallest hash lie together
    bits = np.zeros((n, 64 * SIGNATURE_WORDS), bool)
    for i, s in enumerate(sets):
        bits[i, (s >> np.uint64(20)) & np.uint64(64 * SIGNATURE_WORDS - 1)] = True
    marks = np.packbits(bits, axis=1).view(np.uint64)[order]
    extra = size[order] - np.bitwise_count(marks).sum(1)
    levels = [(marks, extra, size[order], size[order], side[order])]
    while len(levels[-1][0]) > 1:
        m, e, low, high, sides = levels[-1]
        at = np.arange(0, len(m), FAN_OUT)
        levels.append((np.bitwise_or.reduceat(m, at), np.maximum.reduceat(e, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.bitwise_or.reduceat(sides, at)))

    def possible(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        m, e, low, high, sides = levels[level]
        shared = np.bitwise_count(m[a] & m[b]).sum(1, dtype=np.int64) + np.minimum(e[a], e[b])
        most = np.minimum(shared, np.minimum(high[a], high[b]))
        return ((100 + percent) * most >= percent * (low[a] + low[b])) & ((sides[a] | sides[b]) == 3)

    root = np.arange(n)

    def walk(level: int, a: np.ndarray, b: np.ndarray) -> None:
        for k in range(0, len(a), 20_000):
            x, y = a[k: k + 20_000], b[k: k + 20_000]
            if level == 0:
                fresh = (x < y) & (root[x] != root[y])
                x, y = x[fresh], y[fresh]
            go = possible(level, x, y)
            x, y = x[go], y[go]
            if level == 0:
                compare(x, y)
                continue
            below = len(levels[level - 1][0])
            i = (x[:, None] * FAN_OUT + np.arange(FAN_OUT))[:, :, None] + np.zeros(FAN_OUT, int)
            j = (y[:, None] * FAN_OUT + np.arange(FAN_OUT))[:, None, :] + np.zeros(FAN_OUT, int)[:, None]
            keep = (i <= j) & (i < below) & (j < below)
            walk(level - 1, i[keep], j[keep])

    def compare(x: np.ndarray, y: np.ndarray) -> None:
        for i, j in zip(x.tolist(), y.tolist()):
            if root[i] != root[j]:
                s, t = sets[order[i]], sets[order[j]]
                both = len(np.intersect1d(s, t, assume_unique=True))
                if 100 * both >= percent * (len(s) + len(t) - both):
                    root[root == max(root[i], root[j])] = min(root[i], root[j])

    walk(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))
    return local_roots(n, order, order[root])


def tree_links(words: int, percent: int):
    """The function that links the texts of one tree: rows with a node, text and side to links (node, root)."""
    def link(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        data, starts = text_bytes(rows["text"].combine_chunks())
        found: dict[int, tuple[np.ndarray, int]] = {}
        for first, last in slices(starts):
            part = shingle_sets(data[starts[first]: starts[last]], starts[first: last + 1] - starts[first], words)
            found.update(zip(rows["node"][first:last].to_pylist(), zip(part, rows["side"][first:last].to_pylist())))
        nodes = np.array(sorted(found), np.int64)
        root = overlapping([found[n][0] for n in nodes.tolist()], percent, np.array([found[n][1] for n in nodes.tolist()]))
        return pa.table({"node": nodes, "root": nodes[root]})

    return link


def jaccard_join(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text", block_sets: int = BLOCK_SETS) -> DataFrame:
    """Connect texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Returns per input row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links), ``kept``
    (true for one row of each group, the first by id) and ``text_hash``. A text with fewer words is one shingle;
    null, empty and blank texts have none and link with nothing. Ids must be integers; a row without an id is
    compared too, and named after its group if that has an id. Equal texts always link; of repeated rows each
    gets a row, and those equal in id and text are kept together. Sets are compared by 64-bit hashes.

    Texts that share a search key form a group, and signature trees find the true links inside it. Equal sets
    are one node throughout, so copies cost nothing. A group of more than ``block_sets`` sets is dealt to several
    trees that all hold its smallest one; only sets that their own tree doesn't connect to that one can
    add links. These are dealt to blocks of their own, and each pair of such a block with another block of the
    group is one piece of work. No task holds more than two blocks at once; the work grows with the number of
    these sets times the size of their group.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text")).withColumn("code", F.xxhash64("text"))
    factors = np.random.default_rng(0).integers(0, 2 ** 63, key_shape(percent), np.uint64) * np.uint64(2) + np.uint64(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for first, last in slices(starts):
                sets = list(shingle_sets(data[starts[first]: starts[last]], starts[first: last + 1] - starts[first], words))
                nodes = [identity(s) if len(s) else None for s in sets]
                n = last - first
                yield _rows(n, id=batch.column(0).slice(first, n), code=batch.column(2).slice(first, n),
                            node=pa.array(nodes, pa.int64()), size=pa.array([len(s) for s in sets], pa.int64()))
                distinct = {k: s for k, s in zip(nodes, sets) if len(s)}
                if distinct:
                    key = np.concatenate([search_keys(s, factors) for s in distinct.values()]).view(np.int64)
                    node = np.repeat(np.array(list(distinct), np.int64), len(factors))
                    order, new, low = star(key, node)
                    yield _rows(int(new.sum()), node=node[order][new], key=key[order][new])
                    linked = _linked(node[order], low)
                    yield _rows(len(linked[0]), node=linked[0], other=linked[1])

    parsed = stored(rows.select("id", "text", "code").mapInArrow(read, "id long, code long, node long, size long, key long, other long"), "shingles")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([b]) for b in batches]
        if tables:
            key, node = (c.to_numpy() for c in pa.concat_tables(tables).columns)
            order, _, low = star(key, node)
            yield pa.record_batch(_linked(node[order], low), names=["node", "other"])

    # stored, so that no task holds the Python workers of this step and of the next one together
    shared = stored(parsed.where("key is not null").select("key", "node").repartition("key").mapInArrow(meet, "node long, other long"), "key-links")
    met = components(shared.union(parsed.where("other is not null").select("node", "other")))
    groups = stored(met.union(met.select("component", "component")).distinct().toDF("node", "group"), "groups")

    members = parsed.where("size is not null").select("id", "code", "node", "size")
    one = members.join(groups, "node").groupBy("node", "group").agg(F.min(F.struct("id", "code")).alias("one"))
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("blocks"))
    chosen = one.join(blocks, "group").select("node", "group", "blocks", F.col("one.id").alias("_id"), F.col("one.code").alias("_code"))
    texts = rows.join(chosen, F.col("id").eqNullSafe(F.col("_id")) & (F.col("code") == F.col("_code"))).select("node", "group", "blocks", "text")
    texts = stored(texts.withColumn("home", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "group-texts")

    link, every = tree_links(words, percent), F.sequence(F.lit(0), F.col("blocks") - 1)
    places = F.when(F.col("node") == F.col("group"), every).otherwise(F.array("home"))
    own = texts.select("group", F.explode(places).alias("block"), "node", "text", F.lit(3).alias("side"))
    linked = stored(own.groupBy("group", "block").applyInArrow(link, "node long, root long"), "tree-links")
    split = texts.where("blocks > 1").join(linked.distinct(), "node").select("group", "node", "text", (F.col("root") != F.col("group")).alias("apart"))
    sizes = split.groupBy("group").agg(*(F.ceil(F.count_if(x) / block_sets).cast("int").alias(k) for k, x in (("guests", F.col("apart")), ("hosts", ~F.col("apart")))))
    deal = F.when(F.col("apart"), F.pmod(F.xxhash64("node"), "guests")).otherwise(F.col("guests") + F.pmod(F.xxhash64("node"), "hosts"))
    others = F.sequence(F.lit(0), F.col("guests") + F.when(F.col("apart"), F.col("hosts")).otherwise(0) - 1)
    dealt = split.join(sizes.where("guests > 0"), "group").select("group", "node", "text", deal.cast("int").alias("block"), F.explode(others).alias("other"))
    side = F.when(F.col("block") == F.col("other"), 3).when(F.col("block") < F.col("other"), 1).otherwise(2)
    pairs = dealt.select("group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "node", "text", side.alias("side"))
    visited = stored(pairs.groupBy("group", "a", "b").applyInArrow(link, "node long, root long"), "pair-links")
    reach = components(linked.union(visited))

    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "code"))
    named = members.where("node is not null").groupBy("node").agg(first.alias("low")).join(reach, "node", "left").withColumn("top", F.coalesce("component", "node"))
    named = named.join(named.groupBy("top").agg(F.min("low").alias("best")), "top").select("node", "best")
    return members.join(named, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("component_id"),
        (F.col("best").isNull() | F.col("id").eqNullSafe(F.col("best.id")) & (F.col("code") == F.col("best.code"))).alias("kept"), F.col("code").alias("text_hash"))


def _linked(node: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """The distinct pairs of a node and a smaller one."""
    pairs = np.unique(np.stack([node, low])[:, node != low], axis=1)
    return [pairs[0], pairs[1]]


def _rows(n: int, **columns) -> pa.RecordBatch:
    """A batch with the given columns; the others are null."""
    names = ["id", "code", "node", "size", "key", "other"]
    return pa.record_batch([pa.array(columns[k]) if k in columns else pa.nulls(n, pa.int64()) for k in names], names=names)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least nine tenths of their three-word shingles, and the groups they form."""
    return jaccard_join(table(spark, data_dir, "documents"), words=3, percent=90)
