"""Gap sessions: a session ends when the next event is more than ``gap`` later.

Events exactly ``gap`` apart stay together. Sessions are found with one ordered
scan whose carries join sessions across bucket edges, so a key with very many
events, or the unkeyed stream as a whole, is processed by many tasks instead of
one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, ordered_scan


def assign_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap_s: float,
                    start_col: str = "session_start") -> DataFrame:
    """Add the start time of each row's session (per ``keys``) in one ordered scan."""
    gap_us = int(gap_s * 1_000_000)
    s = ordered_scan(df, list(keys), [time_col],
                     [Scan("_sess", "session", time_col, gap=gap_us, strict=True)])
    return s.withColumn(start_col, F.timestamp_micros("_sess")).drop("_sess", "_sess_pos")


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap_s: float) -> DataFrame:
    """Each row with its ``session_start`` and ``session_end`` (last time plus the gap)."""
    keys = list(keys)
    a = assign_sessions(df, keys, time_col, gap_s)
    ends = (a.groupBy(*keys, "session_start")
            .agg((F.max(time_col) + F.expr(f"make_dt_interval(0, 0, 0, {float(gap_s)})"))
                 .alias("session_end")))
    cond = [a[k].eqNullSafe(ends[k]) for k in keys] + [a["session_start"] == ends["session_start"]]
    return a.join(ends, cond).select(a["*"], ends["session_end"])


def session_summary(df: DataFrame, keys: Sequence[str], time_col: str, gap_s: float,
                    aggs: Sequence = ()) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` and ``aggs``."""
    keys = list(keys)
    a = assign_sessions(df, keys, time_col, gap_s)
    return (a.groupBy(*keys, "session_start")
            .agg((F.max(time_col) + F.expr(f"make_dt_interval(0, 0, 0, {float(gap_s)})"))
                 .alias("session_end"), *aggs))
