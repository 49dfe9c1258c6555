"""Event-time progress (watermarks) and late data, audited over a stored event log.

A stream job's watermark at a row is the greatest event time among the rows
that arrived before it, minus the tolerated delay; it is global, not per key,
and null until a row has arrived. Against it each row is

* on time: ``wm`` is null or ``wm < window_end``;
* late but accepted: ``window_end <= wm < window_end + lateness``;
* too late: otherwise.

The batch form computes ``wm`` with an ordered scan over the arrival order, so
the unkeyed prefix maximum is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, ordered_scan

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_watermark(df: DataFrame, order: Sequence[str], time_col: str, delay_ms: int = 0,
                   progress: Column | None = None, wm_col: str = "wm",
                   dedup: bool = False) -> DataFrame:
    """Add ``wm``: greatest ``progress`` (default: event time) of earlier rows minus the delay.

    ``progress`` is in epoch microseconds; a null progress does not move the
    watermark (punctuated progress: only marker rows carry a value).
    """
    src = progress if progress is not None else F.unix_micros(F.col(time_col))
    s = ordered_scan(df.withColumn("_wm_src", src), [], order,
                     [Scan("_wm_max", "max_excl", "_wm_src")], dedup=dedup)
    wm = F.timestamp_micros(F.col("_wm_max") - F.lit(int(delay_ms) * 1000))
    return s.withColumn(wm_col, wm).drop("_wm_src", "_wm_max")


def lateness(wm: Column, window_end: Column, allowed_ms: int = 0) -> Column:
    """``on_time``, ``late`` (accepted) or ``too_late`` for a row of a window."""
    limit = window_end + F.expr(f"make_dt_interval(0, 0, 0, {allowed_ms / 1000.0})")
    return (F.when(wm.isNull() | (wm < window_end), F.lit(ON_TIME))
            .when(wm < limit, F.lit(LATE))
            .otherwise(F.lit(TOO_LATE)))
