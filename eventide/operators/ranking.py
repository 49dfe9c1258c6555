"""Top-k per group.

``row_number`` over a partition followed by ``rn <= k`` is planned by Spark as a
``WindowGroupLimit``: every map task keeps only its own k best rows per group
before the shuffle, so a hot group ships k rows per task instead of all its rows.
Ties must be broken by the caller's ``order`` so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rn") -> DataFrame:
    """Keep the first ``n`` rows of each ``keys`` group in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top2_floor(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The two largest values per group, both starting at 0.

    A value enters only if it is above the current second place, so duplicates
    both count and values at or below zero never enter. This equals the two
    largest positive values of the group, padded with 0.
    """
    pos = df.where(F.col(value) > 0)
    # Only the two largest survive; a map-side top-2 keeps the shuffle small.
    top = top_n(pos.select(*keys, value), keys, [F.col(value).desc()], 2, "_r")
    best = (top.groupBy(*keys)
            .agg(F.max(F.when(F.col("_r") == 1, F.col(value))).alias("first"),
                 F.max(F.when(F.col("_r") == 2, F.col(value))).alias("second")))
    groups = df.select(*keys).distinct()
    return (groups.join(best, [groups[k].eqNullSafe(best[k]) for k in keys], "left")
            .select(*[groups[k] for k in keys],
                    F.coalesce(best["first"], F.lit(0)).cast("int").alias("first"),
                    F.coalesce(best["second"], F.lit(0)).cast("int").alias("second")))
