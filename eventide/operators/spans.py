"""Sets of spans: runs of offsets or stretches of time that are kept merged.

A span has whole-number ends, ``first`` and ``last``, both inside it. A set of merged
spans says which offsets of a topic have been read, or when a site was active, in
as many rows as there are gaps, however many records there were.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged(spans: DataFrame, keys: Sequence[str], reach: int, aggs: Sequence[Column], bits: int) -> DataFrame:
    """Merge spans of a key that overlap or whose distance is at most ``reach``.

    ``aggs`` combine the other columns and must be named after them, as they are applied
    twice: first within stretches of ``2 ** bits``, then to what is left of these. So a key
    with most of the rows is spread over as many tasks as it has stretches, and only one
    row per stretch and gap meets in the second step.
    """
    for part in ([*keys, "_stretch"], [*keys]):
        order = Window.partitionBy(*part).orderBy("first", "last")
        before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        if "_stretch" in part:
            spans = spans.withColumn("_stretch", F.shiftright("first", bits))
        spans = spans.withColumn("_new", F.coalesce(F.col("first") > before + reach, F.lit(True)).cast("int"))
        spans = spans.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        spans = spans.groupBy(*part, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggs).drop("_run", "_stretch")
    return spans


def outside(rows: DataFrame, at: str, spans: DataFrame, keys: Sequence[str], bits: int,
            store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows whose position ``at`` lies in no span of their key.

    Spans are cut at multiples of ``2 ** bits`` where there are rows, so the join is one on
    equal keys and stretches. ``store`` may write the cut spans and read them back: then Spark
    knows their size when it plans that join and need not shuffle the rows to meet a few spans.
    """
    rows = rows.withColumn("_stretch", F.shiftright(at, bits))
    width = 1 << bits
    known = spans.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("first").alias("_first"), F.col("last").alias("_last"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    met = rows.select(*keys, "_stretch").distinct().join(
        known, [*same, F.col("_first") < (F.col("_stretch") + 1) * width, F.col("_last") >= F.col("_stretch") * width]).select(
        *[f"_{k}" for k in keys], F.col("_stretch").alias("_in"), "_first", "_last")
    met = store(met) if store else met
    return rows.join(met, [*same, F.col("_stretch") == F.col("_in"), F.col(at).between(F.col("_first"), F.col("_last"))], "left_anti").drop("_stretch")
