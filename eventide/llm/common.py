"""What the training-data operators share: stored steps, text buffers and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir

#: Texts are handled in runs of about so many bytes, so that numpy's arrays stay in the cache.
SLICE_BYTES = 128 << 10


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared working folder and read back.

    Later steps read the files, so a lost executor never makes Spark compute ``df`` again.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column in one array, and where each text starts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[starts[0]: starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs ``[first, last)`` of texts of about ``most`` bytes; a longer text is a run of its own."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, side="right")) - 1)
        yield first, last
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


#: Factor of polynomial hashes, and its inverse modulo 2^64.
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


@lru_cache(2)
def _powers(size: int, back: bool) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, BACK if back else STEP)))


def powers(n: int, back: bool = False) -> np.ndarray:
    """The first ``n`` powers of ``STEP`` or of its inverse."""
    return _powers(1 << max(18, n.bit_length()), back)[:n]


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0..n-1`` and links ``a[i]``-``b[i]``: the smallest node each one can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one link from every node to the smallest it reaches."""
    for batch in batches:
        ends = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        nodes, at = np.unique(ends, return_inverse=True)
        a, b = at.reshape(ends.shape)
        root = local_roots(len(nodes), a, b)
        far = root != np.arange(len(nodes))
        yield pa.record_batch([nodes[far], nodes[root[far]]], names=["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """Connected components of a graph given as links between two long columns.

    Returns ``(node, component)`` for every node that has a link to another one; the component is the
    smallest node of its group. Each pass links all larger neighbours of a node to its smallest
    neighbour and then does the same for the smaller ones, until nothing changes; passes run as joins
    and grouped minima over the link table, which is stored between them. Null ends are ignored.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    edges = links.select(a.alias("u"), b.alias("v")).where("u <> v")
    edges = stored(edges.mapInArrow(_forest, "u long, v long").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == seen or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
