"""Two-input joins on an equality key plus time.

Every join here has an equality key. Time conditions are turned into extra
equality keys (a window id, a time bucket or a session id) so that Spark plans a
hash or sort-merge join on ``(key, time bucket)``: a hot key is spread over many
buckets instead of landing in one task, and no join compares all pairs of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import windows


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                  right_ts: str, lower_s: float, upper_s: float) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both sides are bucketed on time with a bucket as wide as the interval; each
    left row is copied to the buckets its interval can touch, so the join key is
    ``(keys, bucket)`` and the exact bounds are checked afterwards.
    """
    width_us = int(max(upper_s - lower_s, 1) * 1_000_000)
    lo_us, hi_us = int(lower_s * 1_000_000), int(upper_s * 1_000_000)
    lus = F.unix_micros(F.col(left_ts))
    first_b = F.floor((lus + lo_us) / width_us)
    last_b = F.floor((lus + hi_us) / width_us)
    lb = left.withColumn("_b", F.explode(F.sequence(first_b, last_b)))
    rb = right.withColumn("_b", F.floor(F.unix_micros(F.col(right_ts)) / width_us))
    cond = [lb[k] == rb[k] for k in keys] + [lb["_b"] == rb["_b"]]
    j = lb.join(rb, cond, "inner")
    rus = F.unix_micros(rb[right_ts])
    lus2 = F.unix_micros(lb[left_ts])
    return j.where((rus >= lus2 + lo_us) & (rus <= lus2 + hi_us)).drop(lb["_b"]).drop(rb["_b"])


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                right_ts: str, size, slide=None) -> DataFrame:
    """All pairs with equal keys whose times share a window.

    With ``slide`` the windows overlap and a pair appears once per shared window.
    Output carries ``window_start`` and ``window_end``.
    """
    if slide is None:
        lw = windows.tumble(left, left_ts, size)
        rw = windows.tumble(right, right_ts, size)
    else:
        lw = windows.hop(left, left_ts, size, slide)
        rw = windows.hop(right, right_ts, size, slide)
    rw = rw.withColumnsRenamed({"window_start": "_rws", "window_end": "_rwe"})
    cond = [lw[k] == rw[k] for k in keys] + [lw["window_start"] == rw["_rws"]]
    return lw.join(rw, cond, "inner").drop("_rws", "_rwe")


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str) -> DataFrame:
    """Join a large fact table to a smaller dimension on one key, any join type.

    Spark broadcasts the dimension if its size in bytes allows it, and splits a
    hot key of the fact table otherwise; but it can do neither for the fact side
    of a right or full outer join. So these run as an inner or left join, plus
    the dimension rows that no fact row matches, found by an anti-join against
    the fact table's distinct keys (a map-side aggregate). Null keys never match.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(how)
    base = fact.join(dim, fact[fact_key] == dim[dim_key],
                     "left" if how in ("left", "full") else "inner")
    if how in ("inner", "left"):
        return base
    keys = fact.select(F.col(fact_key).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    unmatched = dim.join(keys, dim[dim_key] == keys["_fk"], "left_anti")
    pad = unmatched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fact.schema],
                           *[F.col(c) for c in dim.columns])
    return base.unionByName(pad)
