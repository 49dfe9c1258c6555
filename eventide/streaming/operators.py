"""Streaming forms of the window, session and join operators.

Each takes a streaming DataFrame with an event-time column, declares a
watermark with the tolerated delay and relies on Spark's state store, which
drops window and join state once the watermark passes it. Results are final in
``append`` mode: a window is emitted once the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sec(x) -> str:
    return f"{x} seconds" if isinstance(x, (int, float)) else str(x)


def windowed(stream: DataFrame, keys: Sequence[str], time_col: str, size, delay,
             aggs: Sequence[Column], slide=None) -> DataFrame:
    """Aggregate per key and tumbling (or sliding) event-time window."""
    w = (F.window(F.col(time_col), _sec(size)) if slide is None
         else F.window(F.col(time_col), _sec(size), _sec(slide)))
    g = (stream.withWatermark(time_col, _sec(delay))
         .groupBy(*keys, w.alias("_w")).agg(*aggs))
    return g.select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), *[a for a in g.columns
                                                           if a not in (*keys, "_w")])


def sessions(stream: DataFrame, keys: Sequence[str], time_col: str, gap, delay,
             aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and gap session; a session closes when the watermark
    passes its last event plus the gap. Sessions over the whole stream need a
    constant key. With ``delay=None`` the stream already carries its watermark."""
    src = stream if delay is None else stream.withWatermark(time_col, _sec(delay))
    g = (src
         .groupBy(*keys, F.session_window(F.col(time_col), _sec(gap)).alias("_s")).agg(*aggs))
    return g.select(*keys, F.col("_s.start").alias("session_start"),
                    F.col("_s.end").alias("session_end"),
                    *[a for a in g.columns if a not in (*keys, "_s")])


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                  right_ts: str, lower_s: float, upper_s: float, delay) -> DataFrame:
    """Stream-stream join of rows with equal keys and
    ``left_ts + lower <= right_ts <= left_ts + upper``; the watermarks on both
    sides bound the join state."""
    lw = left.withWatermark(left_ts, _sec(delay)).alias("l")
    rw = right.withWatermark(right_ts, _sec(delay)).alias("r")
    lo = F.expr(f"make_dt_interval(0, 0, 0, {float(lower_s)})")
    hi = F.expr(f"make_dt_interval(0, 0, 0, {float(upper_s)})")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys]
    cond += [F.col(f"r.{right_ts}") >= F.col(f"l.{left_ts}") + lo,
             F.col(f"r.{right_ts}") <= F.col(f"l.{left_ts}") + hi]
    c = cond[0]
    for x in cond[1:]:
        c = c & x
    return lw.join(rw, c, "inner")


def top_groups_per_window(stream: DataFrame, group: str, value: str, time_col: str, size, delay,
                          n: int = 3) -> DataFrame:
    """Sum ``value`` per ``group`` and tumbling window, then keep the ``n`` groups
    with the highest totals in each window (ties: smaller group first; null
    totals and the null group last).

    Two chained aggregations in append mode: the first emits each window's
    totals once the watermark passes the window; the second collects those few
    rows per window (one per group) and keeps the top ``n``. Output columns:
    ``window_start, window_end, <group>, total, rn``.
    """
    totals = (stream.withWatermark(time_col, _sec(delay))
              .groupBy(F.window(F.col(time_col), _sec(size)).alias("window"), F.col(group))
              .agg(F.sum(value).alias("total")))
    # sort key: total descending with nulls last, then group ascending with nulls last
    item = F.struct(F.col("total").isNull().alias("_tn"), (-F.col("total")).alias("_neg"),
                    F.col(group).isNull().alias("_gn"), F.col(group).alias("_g"),
                    F.col("total").alias("_t"))
    ranked = (totals.groupBy("window")
              .agg(F.slice(F.sort_array(F.collect_list(item)), 1, n).alias("_top")))
    return (ranked.select("window", F.posexplode("_top").alias("_i", "_x"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    F.col("_x._g").alias(group), F.col("_x._t").alias("total"),
                    (F.col("_i") + 1).cast("int").alias("rn")))
