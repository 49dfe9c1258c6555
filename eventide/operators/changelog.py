"""Changelogs: rows tagged ``+I`` (insert), ``-U``/``+U`` (update before/after)
and ``-D`` (delete), ordered by a sequence column.

Spark has no retractions, so updating results are carried as changelog rows
and turned into the current table here. With a key, the latest record per key
decides (a retraction removes the row); without a key, the changelog is a bag
and each row image keeps its net count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDS = ("+I", "+U")
RETRACTS = ("-U", "-D")


def materialize(changes: DataFrame, keys: Sequence[str], seq: str = "seq",
                op: str = "op") -> DataFrame:
    """The current keyed table: per key the record with the highest ``seq``,
    dropped when it is a retraction. Null keys are one key."""
    keys = list(keys)
    value_cols = [c for c in changes.columns if c not in keys]
    best = F.max_by(F.struct(*value_cols), F.col(seq))
    latest = changes.groupBy(*keys).agg(best.alias("_r")).select(*keys, "_r.*")
    return latest.where(F.col(op).isin(*ADDS)).drop(op, seq)


def net_counts(changes: DataFrame, cols: Sequence[str], op: str = "op") -> DataFrame:
    """The changelog read as a bag: net multiplicity of each row image (non-zero only)."""
    sign = F.when(F.col(op).isin(*ADDS), 1).when(F.col(op).isin(*RETRACTS), -1)
    g = changes.groupBy(*cols).agg(F.sum(sign).cast("bigint").alias("net"))
    return g.where(F.col("net") != 0)
