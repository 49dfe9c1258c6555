"""Ordered scans on streams: running totals, numbering and looks back at earlier rows.

Each micro-batch goes through the batch operator (``operators.scan``), which spreads a key over
many tasks. What it needs from earlier batches comes as a few rows per key that precede the new
ones. Rows must reach the stream in order across micro-batches; within one they may come in any.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.scan import Scan, ordered_scan
from eventide.sources.feeds import ARRIVAL_ORDER, activity_rows, behavior_rows, chat_rows
from eventide.streaming.carried import CarriedTables, first_copies, received, run_batches
from eventide.streaming.jobs import ACTIVITY_SCHEMA, GOODS_SCHEMA, TOPIC_SCHEMA, read_folder


def scan_with_past(rows: DataFrame, tables: CarriedTables, batch_id: int, keys: Sequence[str], order: Sequence[str],
                   scans: Sequence[Scan], running: dict[str, str] | None = None, keep: int = 1) -> DataFrame:
    """``ordered_scan`` of a batch's rows after the last ``keep`` rows of each key.

    ``keep`` must cover how far the scans look back. ``running`` names columns whose sum or maximum goes on
    over all batches, with the scan that computes it: in the oldest row kept, the column holds the result so
    far and thus stands for everything before.
    """
    rows = rows.withColumn("_new", F.lit(True))
    past = tables.before(rows.sparkSession, "past", batch_id)
    found = ordered_scan(rows if past is None else rows.unionByName(past), keys, order, scans)
    last = top_n(found, keys, [F.desc(c) for c in order], keep, "_back")
    so_far = {c: F.when(F.col("_back") == keep, F.col(result)).otherwise(F.col(c)) for c, result in (running or {}).items()}
    tables.replace(last.withColumns({**so_far, "_new": F.lit(False)}).select(rows.columns), "past", batch_id)
    return found.where("_new").drop("_new")


def _run_scan(stream: DataFrame, scan: Callable[[DataFrame, CarriedTables, int], DataFrame], checkpoint_dir: str, out_dir: str, timeout_s: float | None) -> None:
    tables = CarriedTables(out_dir)
    run_batches(stream, lambda batch, batch_id: tables.write(scan(batch, tables, batch_id), "results", batch_id), checkpoint_dir, timeout_s)


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result rows of all batches of one of the jobs below."""
    return CarriedTables(out_dir).all(spark, "results").drop("batch_id")


def run_activity_totals(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, timeout_s: float | None = None) -> None:
    """Per activity line, the campaign's line count and amount so far. Lines must land in ``seq`` order."""
    def scan(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
        lines = activity_rows(batch).select("seq", "act_id", F.lit(1).cast("bigint").alias("one"), F.col("amount").cast("bigint").alias("amount"))
        found = scan_with_past(lines, tables, batch_id, ["act_id"], ["seq"], [Scan("user_cnt", "sum", "one"), Scan("amount_cnt", "sum", "amount")],
                               {"one": "user_cnt", "amount": "amount_cnt"})
        return found.select("seq", "act_id", "user_cnt", "amount_cnt")

    _run_scan(read_folder(spark, source_dir, ACTIVITY_SCHEMA), scan, checkpoint_dir, out_dir, timeout_s)


def run_activity_count_tumble(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, size: int = 3, timeout_s: float | None = None) -> None:
    """Per campaign, one result for every ``size`` lines, emitted with the line that completes them.

    An incomplete tail never emits. Lines must land in ``seq`` order.
    """
    back = range(1, size)

    def scan(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
        lines = activity_rows(batch).select("seq", "act_id", F.lit(1).cast("bigint").alias("one"), F.col("amount").cast("bigint").alias("amount"))
        lags = [Scan(f"{c}_{k}", "lag", c, k=k) for k in back for c in ("amount", "seq")]
        found = scan_with_past(lines, tables, batch_id, ["act_id"], ["seq"], [Scan("rn", "sum", "one"), *lags], {"one": "rn"}, keep=max(1, size - 1))
        total = sum((F.col(f"amount_{k}") for k in back), F.col("amount"))
        return found.where(F.col("rn") % size == 0).select(
            "act_id", (F.col("rn") / size).cast("bigint").alias("window_no"), F.col(f"seq_{size - 1}" if size > 1 else "seq").alias("first_seq"),
            F.col("seq").alias("last_seq"), total.alias("amount_sum"))

    _run_scan(read_folder(spark, source_dir, ACTIVITY_SCHEMA), scan, checkpoint_dir, out_dir, timeout_s)


def run_cart_next_buy(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, timeout_s: float | None = None) -> None:
    """Cart events immediately followed by a buy of the same user, found at the buy."""
    def scan(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
        rows = behavior_rows(first_copies(batch, tables, batch_id), dedup=False).select("user_id", "behavior", *ARRIVAL_ORDER)
        found = scan_with_past(rows, tables, batch_id, ["user_id"], ARRIVAL_ORDER, [Scan("before", "prev", "behavior"), Scan("cart_offset", "prev", "record_offset")])
        received(batch, tables, batch_id)
        return found.where("behavior = 'buy' AND before = 'cart'").select("user_id", "cart_offset", F.col("record_offset").alias("buy_offset"))

    _run_scan(read_folder(spark, source_dir, TOPIC_SCHEMA).withColumn("topic", F.lit("behavior")), scan, checkpoint_dir, out_dir, timeout_s)


def run_over_rows_avg(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, timeout_s: float | None = None) -> None:
    """Per goods type, the mean price of each event and the two before it. Events must land in time order."""
    def scan(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
        rows = batch.where("price IS NOT NULL").select("gid", "type", "price", "ts")
        found = scan_with_past(rows, tables, batch_id, ["type"], ["ts", "gid", "price"], [Scan("one", "lag", "price", k=1), Scan("two", "lag", "price", k=2)], keep=2)
        prices = F.filter(F.array("price", "one", "two"), lambda p: p.isNotNull())
        return found.select("gid", "type", "price", "ts", (F.aggregate(prices, F.lit(0).cast("bigint"), lambda a, p: a + p) / F.size(prices)).alias("avg_price"))

    _run_scan(read_folder(spark, source_dir, GOODS_SCHEMA), scan, checkpoint_dir, out_dir, timeout_s)


def run_watermark_audit(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, delay_ms: int = 3001, timeout_s: float | None = None) -> None:
    """Each chat row's watermark, the greatest earlier event time minus the delay, and whether the row is behind it."""
    def scan(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
        rows = chat_rows(first_copies(batch, tables, batch_id), dedup=False).select(*ARRIVAL_ORDER, "ts", F.unix_micros("ts").alias("at"))
        found = scan_with_past(rows, tables, batch_id, [], ARRIVAL_ORDER, [Scan("latest", "max_excl", "at"), Scan("reached", "max", "at")], {"at": "reached"})
        received(batch, tables, batch_id)
        found = found.select("topic_partition", "record_offset", "ts", F.timestamp_micros(F.col("latest") - delay_ms * 1000).alias("wm"))
        return found.withColumn("behind", F.coalesce(F.col("ts") <= F.col("wm"), F.lit(False)))

    _run_scan(read_folder(spark, source_dir, TOPIC_SCHEMA).withColumn("topic", F.lit("chat")), scan, checkpoint_dir, out_dir, timeout_s)


def run_idle_counter(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, ttl_s: int = 10, timeout_s: float | None = None) -> None:
    """Number each user's messages, starting again ``ttl_s`` after the user's latest one.

    Gaps are judged by ``record_time``, so neither a stop nor the speed of a run changes a count. Counters that
    no later record can go on with leave the state.
    """
    ttl = ttl_s * 1_000_000

    def scan(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
        rows = chat_rows(first_copies(batch, tables, batch_id), dedup=False).select("user", *ARRIVAL_ORDER, F.lit(0).cast("bigint").alias("before"), F.lit(True).alias("_new"))
        past = tables.before(batch.sparkSession, "past", batch_id)
        found = ordered_scan(rows if past is None else rows.unionByName(past), ["user"], ARRIVAL_ORDER, [
            Scan("run", "session", "record_time", gap=ttl, strict=False), Scan("oldest", "first", "record_time"), Scan("counted", "first", "before")])
        # only the run that the user's carried row belongs to goes on from its count
        found = found.withColumn("count", F.col("run_pos") + F.when(F.col("run") == F.col("oldest"), F.col("counted")).otherwise(0))
        latest = F.lit(batch.agg(F.max(F.unix_micros("record_time"))).first()[0]).cast("bigint")
        last = top_n(found, ["user"], [F.desc(c) for c in ARRIVAL_ORDER], 1).where(F.coalesce(F.unix_micros("record_time") + ttl > latest, F.lit(True)))
        tables.replace(last.withColumns({"before": F.col("count") - 1, "_new": F.lit(False)}).select(rows.columns), "past", batch_id)
        received(batch, tables, batch_id)
        return found.where("_new").select("topic_partition", "record_offset", "user", "count")

    _run_scan(read_folder(spark, source_dir, TOPIC_SCHEMA).withColumn("topic", F.lit("chat")), scan, checkpoint_dir, out_dir, timeout_s)
