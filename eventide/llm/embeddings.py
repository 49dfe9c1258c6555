"""Near-duplicate vectors: binary codes of rotated vectors decide which pairs need an exact comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import components, local_roots, partitions, stored, table

#: Vectors of a label are compared in blocks of about so many.
BLOCK_ROWS = 2048
#: Half-width of the confidence bound, in standard errors: a true pair is missed about once in 10^9.
WIDTH = 6.0


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary codes of rotated unit vectors and the factor that corrects estimates made from them.

    A code is the signs of the coordinates, packed into bytes; the factor is the inner product of the vector
    and the unit vector that its code stands for.
    """
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(1) / np.sqrt(rotated.shape[1])


def estimates(code: np.ndarray, factor: np.ndarray, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of all inner products of coded and rotated vectors, and a bound on the error per code."""
    size = rotated.shape[1]
    signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
    guess = (signs / (np.sqrt(size) * factor)[:, None]).astype(np.float32) @ rotated.T
    return guess, WIDTH * np.sqrt((1 - factor ** 2).clip(0) / factor ** 2 / max(size - 1, 1)) + 1e-4


def linked_pairs(left: np.ndarray, right: np.ndarray, code: np.ndarray, factor: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with a cosine of at least ``least`` between the unit vectors of two blocks (or of one)."""
    turned = right.astype(np.float32) @ rotation(right.shape[1])
    found = []
    for at in range(0, len(left), 512):
        guess, bound = estimates(code[at: at + 512], factor[at: at + 512], turned)
        a, b = np.nonzero(guess >= (least - bound)[:, None])
        a += at
        if same:
            a, b = a[a < b], b[a < b]
        for k in range(0, len(a), 100_000):
            i, j = a[k: k + 100_000], b[k: k + 100_000]
            exact = np.einsum("ij,ij->i", left[i], right[j]) >= least
            found.append((i[exact], j[exact]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def near_duplicates(vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is its own). Vectors that are null, empty, zero
    or hold null or non-finite numbers, and rows without a label or id, link with nothing; lengths never mix.
    Rows with one id are expected to hold one vector.

    Equal vectors are compared once and weigh as many as they are. The others of a label are dealt to blocks,
    and every pair of blocks is one group of work: all rows are compared, the work grows with the square of a
    label, and a label with most of the rows spreads over as many tasks as it has pairs of blocks. A group
    returns link counts and one link per vector, never its pairs.
    """
    rows = vectors.select(vectors[vec_id].cast("long").alias("vec_id"), vectors[label].alias("label"), vectors[embedding].cast("array<double>").alias("v"))
    good = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("good", F.coalesce(good, F.lit(False)))
    rows = rows.withColumn("same", F.when(F.col("good"), F.struct(F.xxhash64("label", "v"), F.xxhash64("v", F.lit(1), "label"))))
    distinct = stored(rows.where("good").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.any_value("label").alias("label"), F.any_value("v").alias("v")), "vectors")
    sizes = distinct.groupBy("label", F.size("v").alias("dim")).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = distinct.withColumn("dim", F.size("v")).join(sizes, ["label", "dim"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "dim", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "node", "weight", "v")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(group["v"].to_numpy())
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        side = group["block"].to_numpy() == group["a"].iloc[0]
        same = group["a"].iloc[0] == group["b"].iloc[0]
        p = np.flatnonzero(side)
        q = p if same else np.flatnonzero(~side)
        code, factor = codes(x[p].astype(np.float32) @ rotation(x.shape[1]))
        i, j = linked_pairs(x[p], x[q], code, factor, least, same)
        i, j = p[i], q[j]
        weight, node = group["weight"].to_numpy(), group["node"].to_numpy()
        links = np.bincount(i, weight[j], len(x)) + np.bincount(j, weight[i], len(x))
        order = np.argsort(node)
        place = np.argsort(order)
        root = node[order][local_roots(len(x), place[i], place[j])][place]
        any_link = links > 0
        return pd.DataFrame({"node": node[any_link], "links": links[any_link].astype(np.int64), "root": root[any_link]})

    groups = pairs.repartition(partitions(vectors.sparkSession), "label", "dim", "a", "b").groupBy("label", "dim", "a", "b")
    linked = stored(groups.applyInPandas(compare, "node long, links long, root long"), "vector-links")
    reach = components(linked.select("node", "root"))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("same", "node", "weight").join(counts, "node", "left").join(reach, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    out = rows.select("vec_id", "same").join(known, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector: how many others of its label are nearly the same, and the group they form."""
    return near_duplicates(table(spark, data_dir, "embeddings"))
