"""Event-time window assignment and aggregation.

Tumbling, sliding (hop) and cumulative windows are ``[start, end)`` and aligned
to the epoch; a window with no rows produces nothing. Assignment is a
projection (plus an ``Expand`` for overlapping windows), so an aggregate over
windows is an ordinary ``groupBy`` with map-side partial aggregation: no key or
window ever has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds(size) -> int:
    if isinstance(size, (int, float)):
        return int(size)
    num, unit = str(size).split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60,
             "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}[unit]
    return int(num) * scale


def _interval(seconds: int) -> str:
    return f"{seconds} seconds"


def tumble(df: DataFrame, time_col: str, size, start: str = "window_start",
           end: str = "window_end") -> DataFrame:
    """Add the tumbling window of ``time_col`` as two columns."""
    w = F.window(F.col(time_col), _interval(_seconds(size)))
    return df.withColumn("_w", w).withColumns(
        {start: F.col("_w.start"), end: F.col("_w.end")}).drop("_w")


def hop(df: DataFrame, time_col: str, size, slide, start: str = "window_start",
        end: str = "window_end") -> DataFrame:
    """One row per sliding window holding ``time_col`` (``size`` long, every ``slide``)."""
    w = F.window(F.col(time_col), _interval(_seconds(size)), _interval(_seconds(slide)))
    return df.withColumn("_w", w).withColumns(
        {start: F.col("_w.start"), end: F.col("_w.end")}).drop("_w")


def cumulate(df: DataFrame, time_col: str, step, max_size, start: str = "window_start",
             end: str = "window_end") -> DataFrame:
    """One row per cumulative window holding ``time_col``.

    Each period ``[p, p + max_size)`` has windows ``[p, p + step)``,
    ``[p, p + 2 step)`` ... ``[p, p + max_size)``; a row belongs to every window of
    its period whose end lies after it.
    """
    step_s, max_s = _seconds(step), _seconds(max_size)
    period = F.window(F.col(time_col), _interval(max_s))
    us = F.unix_micros(F.col(time_col))
    p_us = F.unix_micros(period.start)
    first_k = F.floor((us - p_us) / F.lit(step_s * 1_000_000)).cast("int") + 1
    ks = F.sequence(first_k, F.lit(max_s // step_s))
    return (df.withColumn("_p", period.start)
            .withColumn("_k", F.explode(ks))
            .withColumn(start, F.col("_p"))
            .withColumn(end, F.timestamp_micros(F.unix_micros(F.col("_p"))
                                                + F.col("_k") * F.lit(step_s * 1_000_000)))
            .drop("_p", "_k"))


def window_time(end: Column) -> Column:
    """The last instant of a window at millisecond precision (``end`` minus 1 ms)."""
    return end - F.expr("INTERVAL 1 MILLISECOND")


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    step = seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))
