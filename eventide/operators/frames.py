"""Sums over a stretch of time up to each event, without gathering a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, ordered_scan


def range_totals(rows: DataFrame, key: str, time: str, value: str, span_us: int, asked: str = "true") -> DataFrame:
    """Per ``(key, time)``: sum and number of ``value`` over the key's rows of the last ``span_us``, ends included.

    Values are first summed per ``(key, time)``. A running sum over each key's time line, with a
    probe just before the stretch begins, gives the sums before it; the stretch is the difference.
    No pairs of rows are formed. ``asked`` (SQL) says for which rows the totals are wanted.
    """
    per_time = rows.groupBy(key, F.unix_micros(time).alias("_at")).agg(
        F.sum(value).cast("bigint").alias("_s"), F.count(F.lit(1)).alias("_c"), F.max(F.expr(asked)).alias("_asked"))
    points = per_time.withColumns({"_t": F.col("_at"), "_kind": F.lit(1)})
    probes = per_time.where("_asked").withColumns({"_t": F.col("_at") - span_us, "_kind": F.lit(0), "_s": F.lit(0).cast("bigint"), "_c": F.lit(0).cast("bigint")})
    line = ordered_scan(points.unionByName(probes), [key], ["_t", "_kind"], [Scan("_cs", "sum", "_s"), Scan("_cc", "sum", "_c")])

    def part(name: str, kind: int):
        return F.max(F.when(F.col("_kind") == kind, F.col(name)))

    # both ends of each stretch in one aggregate: no self-join, so the scan runs once
    return line.where("_asked").groupBy(key, "_at").agg((part("_cs", 1) - part("_cs", 0)).alias("total"), (part("_cc", 1) - part("_cc", 0)).alias("n")).select(
        key, F.timestamp_micros("_at").alias(time), "total", "n")
