"""Streaming jobs that measure events against those shortly before them or in the same window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.operators.frames import range_totals
from eventide.operators.ranking import top_n
from eventide.operators.scan import Scan, ordered_scan
from eventide.sources.feeds import activity_rows
from eventide.streaming.carried import CarriedTables, run_batches
from eventide.streaming.jobs import ACTIVITY_SCHEMA, GOODS_SCHEMA, read_folder

# ------------------------------------------------------------- price spikes


def _spikes(rows: DataFrame, span_us: int, times: float) -> DataFrame:
    """The rows marked ``due`` whose price is more than ``times`` the mean of their type's last ``span_us``."""
    found = range_totals(rows, "type", "ts", "price", span_us, asked="due").select(F.col("type").alias("_type"), F.col("ts").alias("_ts"), "total", "n")
    met = rows.where("due").join(found, F.col("type").eqNullSafe(F.col("_type")) & (F.col("ts") == F.col("_ts")))
    return met.where(F.col("price") * F.col("n") > times * F.col("total")).select(
        "gid", "type", "price", "ts", F.col("n").alias("n_events"), (F.col("total") / F.col("n")).alias("mean_price"))


def run_price_spikes(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, span_min: int = 60, times: int = 2,
                     timeout_s: float | None = None) -> None:
    """Report price events above ``times`` the mean price of their type over the last ``span_min`` minutes.

    Events of equal time count for each other, and some may come with the next batch. So those
    of the latest time wait in a buffer until a later event shows that their time is complete. The
    buffer also holds the events that later means need, and no others. Events must reach the
    stream in time order across micro-batches.
    """
    tables, span = CarriedTables(out_dir), span_min * 60_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("price IS NOT NULL").select("gid", "type", "price", "ts", F.lit(True).alias("due"))
        old = tables.before(batch.sparkSession, "buffer", batch_id)
        rows = (rows if old is None else rows.unionByName(old.drop("batch_id"))).persist()
        latest = F.lit(rows.agg(F.max(F.unix_micros("ts"))).first()[0]).cast("bigint")
        waits = F.unix_micros("ts") == latest
        tables.write(_spikes(rows.withColumn("due", F.col("due") & ~waits), span, times), "spikes", batch_id)
        tables.replace(rows.where(F.unix_micros("ts") >= latest - span).withColumn("due", F.col("due") & waits), "buffer", batch_id)
        rows.unpersist()

    run_batches(read_folder(spark, source_dir, GOODS_SCHEMA), process, checkpoint_dir, timeout_s)


def read_price_spikes(spark: SparkSession, out_dir: str, span_min: int = 60, times: int = 2) -> DataFrame:
    """All spikes reported, and those among the events that still wait for others of their time."""
    tables = CarriedTables(out_dir)
    waiting = _spikes(tables.latest(spark, "buffer"), span_min * 60_000_000, times)
    return tables.all(spark, "spikes").drop("batch_id").unionByName(waiting)


# --------------------------------------------------- last lines of the stream

def run_last_lines(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, size: int = 5, every: int = 2, timeout_s: float | None = None) -> None:
    """After every ``every``-th activity line, over all campaigns, report the last ``size`` lines.

    Lines are numbered across micro-batches: within a batch by a distributed scan, on top of the
    number that earlier batches reached. The last ``size - 1`` lines are carried along. Lines must
    reach the stream in ``seq`` order.
    """
    tables = CarriedTables(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = ordered_scan(activity_rows(batch).select("seq", "act_id", "amount"), [], ["seq"], [Scan("n", "count")])
        tail, done = tables.before(batch.sparkSession, "tail", batch_id), 0
        if tail is not None:
            done = tail.agg(F.max("n")).first()[0] or 0
            lines = lines.withColumn("n", F.col("n") + done).unionByName(tail)
        lines = tables.write(lines, "numbered", batch_id)
        ends = F.filter(F.sequence("n", F.col("n") + size - 1), lambda end: (end % every == 0) & (end > done))
        last = lines.withColumn("end", F.explode(ends)).groupBy("end").agg(
            F.max("n").alias("reached"), F.max("seq").alias("last_seq"), F.count("*").alias("n_lines"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "act_id"))), lambda x: x["act_id"].cast("string")), "__").alias("act_ids"),
            F.sum("amount").alias("amount_sum"))
        tables.write(last.where("reached = end").select("last_seq", "n_lines", "act_ids", "amount_sum"), "reports", batch_id)
        total = lines.agg(F.max("n")).first()[0] or 0
        tables.replace(lines.where(F.col("n") > total - size + 1), "tail", batch_id)

    run_batches(read_folder(spark, source_dir, ACTIVITY_SCHEMA), process, checkpoint_dir, timeout_s)


def read_last_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All reports so far."""
    return CarriedTables(out_dir).all(spark, "reports").drop("batch_id")


# ------------------------------------------------------- totals per window

def run_top_types(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, size_s: int = 5, timeout_s: float | None = None) -> None:
    """Total price per goods type and tumbling window, for the ranking of ``read_top_types``.

    Each micro-batch writes the totals of its own events. No window ever closes, so an
    event counts however late it is read.
    """
    tables = CarriedTables(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        prices = windows.tumble(batch.where("ts IS NOT NULL").select("type", "price", "ts"), "ts", size_s)
        tables.write(prices.groupBy("window_start", "window_end", "type").agg(F.sum("price").alias("total")), "totals", batch_id)

    run_batches(read_folder(spark, source_dir, GOODS_SCHEMA), process, checkpoint_dir, timeout_s)


def read_top_types(spark: SparkSession, out_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` types with the highest totals in each window so far (ties: smaller type; null totals and the null type last)."""
    totals = CarriedTables(out_dir).all(spark, "totals").groupBy("window_start", "window_end", "type").agg(F.sum("total").alias("total"))
    return top_n(totals, ["window_start", "window_end"], [F.desc_nulls_last("total"), F.asc_nulls_last("type")], n)
