"""Event-sequence patterns per key.

A pattern is matched over each key's sequence of events in a given order.
Stages test conditions on single events (``where``); the contiguity between
stages is one of

* *next*: the very next event of the key must match (strict contiguity);
* *followed by*: the first later matching event, others allowed between;
* *followed by any*: every later matching event;
* *times / range / one-or-more*: runs of consecutive matching events
  (consecutive once the non-matching events are removed);
* *until*: a loop of matching events ended by a stop event, which is not part
  of the match.

Instead of a per-key automaton, each relation is computed with an ordered scan
(previous/next event, next matching event, rank among matching events). Runs
of limited length are generated from ranks: a match ending at rank ``r`` and
starting at rank ``i`` is found with an equi-join on ``(key, rank)``, which is
unique. Runs of any length and pairs at any distance can be many more than the
events, up to the square of a key's events. There the events are packed into
blocks; pairs of blocks are dealt to the tasks and unfolded there, so the matches
themselves are never shuffled, stored or held in memory, and a key with many
events is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, ordered_scan

#: Events of a key that are packed into one row before they are paired.
BLOCK_EVENTS = 512


def next_event(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add the columns of each event's next event of the same key."""
    return ordered_scan(df, keys, order, [Scan(prefix + c, "next", c) for c in cols])


def first_later(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column,
                col: str, out: str, dedup: bool = False) -> DataFrame:
    """Add ``col`` of the first strictly later event of the key meeting ``cond``.

    With ``dedup`` rows equal in ``keys + order`` count once.
    """
    d = df.withColumn("_fl", F.when(cond, F.col(col)))
    return ordered_scan(d, keys, order, [Scan(out, "next_nonnull", "_fl")],
                        dedup=dedup).drop("_fl")


def ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column,
           rank_col: str = "rank") -> DataFrame:
    """Events meeting ``cond``, numbered 1, 2, ... per key in order."""
    return ordered_scan(df.where(cond), keys, order, [Scan(rank_col, "count")])


def runs(matching: DataFrame, keys: Sequence[str], rank_col: str, id_col: str,
         min_len: int = 1, max_len: int | None = None) -> DataFrame:
    """Every run of consecutive matching events with a length in ``[min_len, max_len]``.

    ``matching`` holds the matching events with their rank per key. Each event
    ends the runs that start at the ranks ``rank - n + 1``; the start event is
    found by an equi-join on ``(keys, rank)``. ``max_len=None`` means no limit:
    an event of rank ``r`` then ends ``r - min_len + 1`` runs, which are unfolded
    from pairs of blocks.
    Returns ``keys, first_<id>, last_<id>, n``.
    """
    keys = list(keys)
    r = F.col(rank_col)
    if max_len is None:
        starts = matching.select(*keys, r.alias("_no"), F.col(id_col).alias("_first"))
        ends = matching.select(*keys, r.alias("_no"), F.col(id_col).alias("_last"), r.alias("_end"),
                               (r - min_len + 1).alias("_upto"))
        j = _pairs_up_to(starts, ends, keys)
        return j.select(*keys, F.col("_first").alias(f"first_{id_col}"), F.col("_last").alias(f"last_{id_col}"),
                        (F.col("_end") - F.col("_start") + 1).cast("int").alias("n"))
    lo = F.greatest(F.lit(1), r - max_len + 1)
    ends = matching.where(r >= min_len).select(
        *keys, r.alias("_end"), F.col(id_col).alias("_last"),
                           F.explode(F.sequence(lo, r - min_len + 1)).alias("_start"))
    ends = ends.where(F.col("_start") <= F.col("_end") - min_len + 1)
    starts = matching.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                             r.alias("_srank"), F.col(id_col).alias("_first"))
    cond = [ends[k] == starts[f"_s_{k}"] for k in keys] + [ends["_start"] == starts["_srank"]]
    j = ends.join(starts, cond)
    return j.select(*[ends[k] for k in keys], F.col("_first").alias(f"first_{id_col}"),
                    F.col("_last").alias(f"last_{id_col}"),
                    (F.col("_end") - F.col("_start") + 1).cast("int").alias("n"))


def _pairs_up_to(starts: DataFrame, ends: DataFrame, keys: list[str]) -> DataFrame:
    """Every start with every end of the same key whose ``_upto`` is not below the start's number.

    Both sides are numbered per key by ``_no``. Returns the keys, the start's number as
    ``_start`` and the other columns of both sides.
    """
    def packed(rows: DataFrame, out: str, bound: Column) -> DataFrame:
        event = F.struct(*[c for c in rows.columns if c not in keys])
        return (rows.groupBy(*keys, F.floor(F.col("_no") / BLOCK_EVENTS).alias("_block"))
                .agg(F.collect_list(event).alias(out), bound).drop("_block"))

    starts = packed(starts, "_starts", F.min("_no").alias("_from"))
    ends = packed(ends, "_ends", F.max("_upto").alias("_to"))
    n = int(starts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the number is given, as Spark would merge partitions by the size of the blocks, not of the pairs
    blocks = starts.join(ends, keys).where("_from <= _to").repartition(n)
    return (blocks.select(*keys, "_starts", F.inline("_ends")).drop("_no")
            .select("*", F.inline("_starts")).drop("_starts").withColumnRenamed("_no", "_start").where("_start <= _upto"))


def pairs_followed_by_any(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                          first: Column, then: Column, id_col: str) -> DataFrame:
    """Every pair (an event meeting ``first``, a later event meeting ``then``).

    Each ``then`` event knows how many ``first`` events came before it (a
    running count) and is paired with those numbers. Returns ``keys, first_<id>, then_<id>``.
    """
    keys = list(keys)
    d = df.withColumns({"_is_a": F.when(first, 1).otherwise(0), "_is_b": F.when(then, 1).otherwise(0)})
    s = ordered_scan(d, keys, order, [Scan("_a_upto", "sum", "_is_a"), Scan("_b_upto", "sum", "_is_b")])
    a = s.where("_is_a = 1").select(*keys, F.col("_a_upto").alias("_no"), F.col(id_col).alias("_aid"))
    b = s.where("_is_b = 1").select(*keys, F.col("_b_upto").alias("_no"), F.col(id_col).alias("_bid"),
                                    (F.col("_a_upto") - F.col("_is_a")).alias("_upto"))
    return _pairs_up_to(a, b, keys).select(*keys, F.col("_aid").alias(f"first_{id_col}"),
                                           F.col("_bid").alias(f"then_{id_col}"))
