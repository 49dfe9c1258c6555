"""Ordered prefix scans per key that stay parallel under skew.

Stream jobs fold rows in arrival order: running sums, running maxima, "the
previous row of this user", "the latest event time seen so far". On a table the
textbook form is a window function partitioned by the key, which puts every row
of a key into one task, and with no key puts the whole table into one task.

``ordered_scan`` splits the order into buckets of about a million rows first:

1. Rows are range-partitioned by ``keys + order``, so a bucket is a contiguous
   slice of the order and a hot key is spread over many buckets.
2. Window functions partitioned by ``keys`` and bucket give every row its result
   within the bucket. The rows are stored with these results: a lost executor
   never makes Spark deal the rows anew, which could move bucket edges.
3. The last row of a key in a bucket knows all that other buckets need. Only the
   first and last key of a bucket can go on in a neighbour, so at most two such
   rows per bucket are folded, by window functions again, into what each bucket
   has to add to its own results, and joined back. They are stored too, so Spark
   knows their size when it plans that join.

Kinds of scan (``Scan.kind``):

``count``                rows of the key up to and including this one
``sum``                  running sum of ``col`` (nulls count as 0)
``max`` / ``max_excl``   running maximum including / excluding this row
``min``                  running minimum of ``col``
``first``                ``col`` of the key's first row
``prev`` / ``next``      ``col`` of the previous / next row of the key
``lag``                  ``col`` of the row ``k`` places before
``last_nonnull``         latest non-null ``col`` up to this row (``_excl``: before it)
``next_nonnull``         first non-null ``col`` strictly after this row
``argmax`` / ``argmin``  running maximum / minimum of ``col`` and the ``payload``
                         columns of the earliest row holding it (all null until
                         ``col`` has a value)
``session``              gap sessions over ``col`` (a time in microseconds, and the
                         first order column): the start of the row's session and,
                         as ``<name>_pos``, the row's position in it. A new session
                         starts when the gap to the previous row exceeds ``gap``
                         (or reaches it, with ``strict=False``)

Integral columns are scanned as ``bigint`` and timestamps as ``unix_micros``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from eventide.session import work_dir

_KINDS = {"count", "sum", "max", "max_excl", "min", "first", "prev", "next", "lag",
          "last_nonnull", "last_nonnull_excl", "next_nonnull", "argmax", "argmin", "session"}
START = Window.unboundedPreceding


@dataclass(frozen=True)
class Scan:
    """One prefix result to compute; see the module docstring for the kinds."""
    name: str
    kind: str
    col: str | None = None
    payload: tuple = field(default_factory=tuple)
    k: int = 1
    gap: int = 0
    strict: bool = True

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")


def _value(schema: T.StructType, name: str) -> Column:
    kind = schema[name].dataType
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(name)
    return F.col(name).cast("bigint") if isinstance(kind, T.IntegralType) else F.col(name)


def _goes_on(gap: Column, s: Scan) -> Column:
    """Whether a row so long after the previous one belongs to the same session."""
    return F.coalesce(gap <= s.gap if s.strict else gap < s.gap, F.lit(False))


def _within(s: Scan, schema: T.StructType, part: WindowSpec, order: list[str]) -> tuple[Column, Column]:
    """A row's result within its bucket, and what the bucket's last row tells the others."""
    bucket = part.orderBy(*order)
    upto, before = bucket.rowsBetween(START, 0), bucket.rowsBetween(START, -1)
    v = _value(schema, s.col) if s.col else None
    rn = F.col("_rn")
    if s.kind == "count":
        return rn, rn
    if s.kind == "sum":
        total = F.sum(F.coalesce(v, F.lit(0))).over(upto)
        return total, total
    if s.kind in ("max", "min"):
        best = (F.max if s.kind == "max" else F.min)(v).over(upto)
        return best, best
    if s.kind == "max_excl":
        return F.max(v).over(before), F.max(v).over(upto)
    if s.kind in ("argmax", "argmin"):
        # the place in the order settles ties in favour of the earliest row
        sign = -1 if s.kind == "argmax" else 1
        entry = F.struct(v.alias("v"), (sign * F.col("_b")).alias("b"), (sign * rn).alias("r"),
                         *[_value(schema, p).alias(f"p{j}") for j, p in enumerate(s.payload)])
        best = (F.max if s.kind == "argmax" else F.min)(F.when(v.isNotNull(), entry)).over(upto)
        return best, best
    if s.kind == "first":
        first = F.first(F.struct(v.alias("v"))).over(upto)
        return first, first
    if s.kind in ("prev", "lag"):
        k = s.k if s.kind == "lag" else 1
        tail = F.collect_list(F.struct(v.alias("v"))).over(bucket.rowsBetween(1 - k, 0))
        return F.lag(F.struct(v.alias("v")), k).over(bucket), tail
    if s.kind == "next":
        return F.lead(F.struct(v.alias("v"))).over(bucket), F.first(F.struct(v.alias("v"))).over(upto)
    if s.kind == "last_nonnull":
        last = F.last(v, True).over(upto)
        return last, last
    if s.kind == "last_nonnull_excl":
        return F.last(v, True).over(before), F.last(v, True).over(upto)
    if s.kind == "next_nonnull":
        # read backwards: a frame that reaches forward to the end costs a pass per row
        back = part.orderBy(F.desc("_rn")).rowsBetween(START, -1)
        return F.last(v, True).over(back), F.first(v, True).over(upto)
    new = ~_goes_on(v - F.lag(v).over(bucket), s)
    return F.struct(v.alias("v"), new.alias("new")), F.first(v).over(upto)


def _carried(s: Scan, told: Column, key: WindowSpec) -> Column:
    """What the buckets around one of a key tell it, from one row per bucket."""
    before = key.orderBy("_b").rowsBetween(START, -1)
    if s.kind in ("count", "sum"):
        return F.sum(told).over(before)
    if s.kind in ("max", "max_excl", "argmax"):
        return F.max(told).over(before)
    if s.kind in ("min", "argmin"):
        return F.min(told).over(before)
    if s.kind == "first":
        return F.first(told).over(before)
    if s.kind in ("prev", "lag"):
        # every bucket holds a row at least, so k buckets hold the k rows before
        k = s.k if s.kind == "lag" else 1
        return F.flatten(F.collect_list(told).over(key.orderBy("_b").rowsBetween(-k, -1)))
    if s.kind == "next":
        return F.lead(told).over(key.orderBy("_b"))
    if s.kind == "next_nonnull":
        return F.last(told, True).over(key.orderBy(F.desc("_b")).rowsBetween(START, -1))
    return F.last(told, True).over(before)


def _joined(s: Scan, own: Column, carry: Column) -> dict[str, Column]:
    """The result of a row over the whole key."""
    if s.kind in ("count", "sum"):
        return {s.name: (own + F.coalesce(carry, F.lit(0))).cast("bigint")}
    if s.kind in ("max", "max_excl"):
        return {s.name: F.greatest(own, carry)}
    if s.kind == "min":
        return {s.name: F.least(own, carry)}
    if s.kind in ("argmax", "argmin"):
        best = (F.greatest if s.kind == "argmax" else F.least)(own, carry)
        return {s.name: best["v"]} | {f"{s.name}_{p}": best[f"p{j}"] for j, p in enumerate(s.payload)}
    if s.kind == "first":
        return {s.name: F.coalesce(carry, own)["v"]}
    if s.kind in ("prev", "lag"):
        k = s.k if s.kind == "lag" else 1
        return {s.name: F.coalesce(own, F.get(carry, F.size(carry) - (k + 1 - F.col("_rn"))))["v"]}
    if s.kind == "next":
        return {s.name: F.coalesce(own, carry)["v"]}
    if s.kind == "session":
        goes_on = F.coalesce(carry["goes_on"], F.lit(False)) & (own["at"] == 1)
        return {s.name: F.when(goes_on, carry["start"]).otherwise(own["v"]),
                f"{s.name}_pos": F.col("_rn") - F.when(goes_on, -carry["n"]).otherwise(own["at"] - 1)}
    return {s.name: F.coalesce(own, carry)}


def _session_carry(last: DataFrame, s: Scan, own: str, told: str, carry: str, key: WindowSpec) -> DataFrame:
    """Whether a bucket's first row goes on with the session before it, where that began and how many rows it has.

    A session began in the latest bucket that has a break inside or doesn't go on with the one before it.
    """
    run = key.orderBy("_b")
    last = last.withColumns({"_on": _goes_on(F.col(told) - F.lag(F.col(f"{own}.end")).over(run), s),
                             "_sum": F.sum("_rn").over(run.rowsBetween(START, 0))})
    here = F.when(~F.col("_on") | (F.col(f"{own}.at") > 1), F.struct(
        F.col(f"{own}.v").alias("start"), (F.col("_sum") - F.col("_rn") + F.col(f"{own}.at") - 1).alias("skip")))
    began = F.last(here, True).over(run.rowsBetween(START, -1))
    return last.withColumn(carry, F.struct(F.col("_on").alias("goes_on"), began["start"].alias("start"),
                                           (F.col("_sum") - F.col("_rn") - began["skip"]).alias("n"))).drop("_on", "_sum")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 scans: Sequence[Scan], num_partitions: int | None = None,
                 dedup: bool = False, rows_per_bucket: int | None = None) -> DataFrame:
    """Add the prefix results ``scans`` to every row of ``df``.

    ``order`` must be a total order within each key (ties give an arbitrary
    order); nulls come first. With ``dedup`` rows equal in ``keys + order`` are
    kept once. The number of buckets follows from the number of rows, one per
    ``rows_per_bucket`` (session setting ``eventide.scan.rowsPerBucket``, default
    one million), unless ``num_partitions`` sets it.
    """
    spark, keys, order = df.sparkSession, list(keys), list(order)
    if num_partitions is None:
        size = rows_per_bucket or int(spark.conf.get("eventide.scan.rowsPerBucket", "1000000"))
        num_partitions = max(1, -(-df.count() // size))
    rows = df.repartitionByRange(num_partitions, *keys, *order)
    if dedup:
        rows = rows.dropDuplicates([*keys, *order])  # copies share a bucket: no further shuffle
    part, key = Window.partitionBy(*keys, "_b"), Window.partitionBy(*keys)
    bucket = part.orderBy(*order)
    rows = rows.withColumn("_b", F.spark_partition_id()).withColumns(
        {"_rn": F.row_number().over(bucket).cast("bigint"), "_end": F.lead(F.lit(True)).over(bucket).isNull()})
    within = {}
    for i, s in enumerate(scans):
        own, told = _within(s, df.schema, part, order)
        within |= {f"_own{i}": own, f"_told{i}": told}
    rows = rows.withColumns(within)
    for i, s in enumerate(scans):
        if s.kind == "session":
            began = F.when(F.col(f"_own{i}.new"), F.struct(F.col(f"_own{i}.v").alias("v"), F.col("_rn").alias("at")))
            began = F.last(began, True).over(bucket.rowsBetween(START, 0))
            rows = rows.withColumn(f"_own{i}", F.struct(began["v"].alias("v"), began["at"].alias("at"), F.col(f"_own{i}.v").alias("end")))
    rows = rows.withColumns({f"_told{i}": F.when(F.col("_end"), F.col(f"_told{i}")) for i in range(len(scans))})
    folder = work_dir(spark, "ordered-scan")
    rows = _stored(rows, f"{folder}/rows")

    last = rows.where("_end").withColumn("_buckets", F.count("*").over(key)).where("_buckets > 1")
    for i, s in enumerate(scans):
        if s.kind == "session":
            last = _session_carry(last, s, f"_own{i}", f"_told{i}", f"_carry{i}", key)
        else:
            last = last.withColumn(f"_carry{i}", _carried(s, F.col(f"_told{i}"), key))
    carries = last.select(F.col("_b").alias("_in"), *[F.col(k).alias(f"_key{j}") for j, k in enumerate(keys)],
                          *[f"_carry{i}" for i in range(len(scans))])
    carries = _stored(carries, f"{folder}/carries")
    same = F.col("_b") == F.col("_in")
    for j, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{j}"))
    whole = rows.join(carries, same, "left")
    out = {}
    for i, s in enumerate(scans):
        out |= _joined(s, F.col(f"_own{i}"), F.col(f"_carry{i}"))
    kept = [c for c in df.columns if c not in out]
    return whole.select(*kept, *[c.alias(name) for name, c in out.items()])
