"""Streaming jobs over topics that redeliver records and let partitions lag.

Every job remembers the records it has read as offset ranges (``carried.received``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import text
from eventide.operators.scan import Scan, ordered_scan
from eventide.operators.spans import merged
from eventide.sources.feeds import ARRIVAL_ORDER, behavior_rows, chat_rows
from eventide.streaming.carried import CarriedTables, first_copies, received, run_batches
from eventide.streaming.jobs import TOPIC_SCHEMA, read_folder

#: Stretches of 2 ** 32 microseconds, about 72 minutes, in which sessions are merged first.
TIME_BITS = 32
HOUR = 3_600_000_000


def _topics(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """The records of several topics as one stream; ``sources`` maps a topic's name to its folder."""
    streams = [read_folder(spark, path, TOPIC_SCHEMA).withColumn("topic", F.lit(name)) for name, path in sources.items()]
    return reduce(DataFrame.unionByName, streams)


# ------------------------------------------------------------ offset ranges

def run_topic_ranges(spark: SparkSession, sources: dict[str, str], checkpoint_dir: str, out_dir: str, timeout_s: float | None = None) -> None:
    """Keep track of which offsets of each topic have been received."""
    tables = CarriedTables(out_dir)
    run_batches(_topics(spark, sources), lambda batch, batch_id: received(batch, tables, batch_id), checkpoint_dir, timeout_s)


def read_topic_ranges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Longest runs of offsets without a gap, and how many redelivered copies were met in each."""
    length = F.col("last") - F.col("first") + 1
    return CarriedTables(out_dir).latest(spark, "ranges").select(
        "topic", "topic_partition", F.col("first").alias("first_offset"), F.col("last").alias("last_offset"), (F.col("n_records") - length).alias("n_copies"))


# ------------------------------------------------------------ word counts

def run_word_count(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, timeout_s: float | None = None) -> None:
    """Count the words of everything that has landed in ``source_dir`` and stop.

    Each micro-batch writes the counts of its new records; starting again with the same
    checkpoint continues where the last run stopped.
    """
    tables = CarriedTables(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = chat_rows(first_copies(batch, tables, batch_id), dedup=False)
        tables.write(rows.select(F.explode(text.words(F.col("message"))).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "counts", batch_id)
        received(batch, tables, batch_id)

    run_batches(_topics(spark, {"chat": source_dir}), process, checkpoint_dir, timeout_s)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: the sum of what the batches counted."""
    return CarriedTables(out_dir).all(spark, "counts").groupBy("word").agg(F.sum("n").alias("n"))


# ----------------------------------------------------------- site sessions

def run_site_sessions(spark: SparkSession, chat_dir: str, behavior_dir: str, checkpoint_dir: str, out_dir: str,
                      gap_s: int = 5, timeout_s: float | None = None) -> None:
    """Find the periods in which anybody was active, over both topics together.

    Sessions are spans of time that new events extend, join or add to, however late they
    are read. They are merged within stretches of time first, so although all events have
    one key, no task gets them all.
    """
    tables = CarriedTables(out_dir)
    sums = [F.sum(c).alias(c) for c in ("n_chat", "n_behavior")]

    def process(batch: DataFrame, batch_id: int) -> None:
        new = first_copies(batch, tables, batch_id)
        chat = chat_rows(new.where("topic = 'chat'"), dedup=False).select(F.unix_micros("ts").alias("first"), F.lit(1).alias("n_chat"), F.lit(0).alias("n_behavior"))
        acts = behavior_rows(new.where("topic = 'behavior'"), dedup=False).select(F.unix_micros("record_time").alias("first"), F.lit(0).alias("n_chat"), F.lit(1).alias("n_behavior"))
        events = chat.unionByName(acts).where("first IS NOT NULL").groupBy("first").agg(*sums).withColumn("last", F.col("first"))
        old = tables.before(batch.sparkSession, "sessions", batch_id)
        events = events if old is None else events.unionByName(old.drop("batch_id"))
        tables.replace(merged(events, [], gap_s * 1_000_000, sums, TIME_BITS), "sessions", batch_id)
        received(batch, tables, batch_id)

    run_batches(_topics(spark, {"chat": chat_dir, "behavior": behavior_dir}), process, checkpoint_dir, timeout_s)


def read_site_sessions(spark: SparkSession, out_dir: str, gap_s: int = 5) -> DataFrame:
    """The sessions so far; each ends ``gap_s`` after its last event."""
    return CarriedTables(out_dir).latest(spark, "sessions").select(
        F.timestamp_micros("first").alias("session_start"), F.timestamp_micros(F.col("last") + gap_s * 1_000_000).alias("session_end"), "n_chat", "n_behavior")


# ----------------------------------------------------------- chat sessions

def run_chat_sessions(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, gap_s: int = 5, timeout_s: float | None = None) -> None:
    """Per-user chat sessions, which end after ``gap_s`` without a message.

    A message extends, joins or adds to the user's sessions however late it is read, so
    none is left out and no delay has to be guessed.
    """
    tables, n_msgs = CarriedTables(out_dir), F.sum("n_msgs").alias("n_msgs")

    def process(batch: DataFrame, batch_id: int) -> None:
        chats = chat_rows(first_copies(batch, tables, batch_id), dedup=False).where("ts IS NOT NULL")
        spans = chats.groupBy("user", F.unix_micros("ts").alias("first")).agg(F.count("*").alias("n_msgs")).withColumn("last", F.col("first"))
        old = tables.before(batch.sparkSession, "sessions", batch_id)
        spans = spans if old is None else spans.unionByName(old.drop("batch_id"))
        tables.replace(merged(spans, ["user"], gap_s * 1_000_000, [n_msgs], TIME_BITS), "sessions", batch_id)
        received(batch, tables, batch_id)

    run_batches(_topics(spark, {"chat": source_dir}), process, checkpoint_dir, timeout_s)


def read_chat_sessions(spark: SparkSession, out_dir: str, gap_s: int = 5) -> DataFrame:
    """The sessions so far; each ends ``gap_s`` after its last message."""
    return CarriedTables(out_dir).latest(spark, "sessions").select(
        "user", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros(F.col("last") + gap_s * 1_000_000).alias("session_end"), "n_msgs")


# ------------------------------------------------------------- cart outcomes

def _latest_time(rows: DataFrame) -> int | None:
    return rows.agg(F.max(F.unix_micros("record_time"))).first()[0]


def run_cart_outcomes(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, hours: int = 24, timeout_s: float | None = None) -> None:
    """For every cart event, count the user's buys of the next ``hours`` and find the first.

    Carts stay open for that time and are carried from batch to batch; then they are written
    for good. Buys are counted as the difference of two running counts, one at the cart and
    one at a mark placed where its time ends, so no pairs of carts and buys are formed and
    a user with most of the events is spread over many tasks. Records must reach the
    stream in arrival order across micro-batches.
    """
    tables, span = CarriedTables(out_dir), hours * HOUR
    cart = ["user_id", "topic_partition", "cart_offset"]

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = behavior_rows(first_copies(batch, tables, batch_id), dedup=False).where("behavior IN ('cart', 'buy')")
        at, buy = F.unix_micros("record_time"), F.col("behavior") == "buy"
        events = rows.select("user_id", "topic_partition", F.col("record_offset").alias("cart_offset"), at.alias("t"), F.lit(1).alias("kind"), at.alias("cart_at"),
                             buy.cast("int").alias("buy"), F.when(buy, F.struct(F.col("record_offset").alias("offset"), at.alias("at"))).alias("bought"),
                             F.lit(0).cast("bigint").alias("n_before"), F.lit(None).cast("bigint").alias("first_before"))
        none = F.lit(None).cast(events.schema["bought"].dataType)
        starts = events.where("buy = 0")
        old = tables.before(batch.sparkSession, "open", batch_id)
        if old is not None:  # all buys of this batch come after the carts of earlier ones
            old = old.select(*cart, F.lit(-(2 ** 63)).alias("t"), F.lit(0).alias("kind"), "cart_at", F.lit(0).alias("buy"), none.alias("bought"),
                             F.col("n_buys").alias("n_before"), F.col("first_buy_offset").alias("first_before"))
            events, starts = events.unionByName(old), starts.unionByName(old)
        ends = starts.withColumns({"t": F.col("cart_at") + span, "kind": F.lit(2)})
        line = ordered_scan(events.unionByName(ends), ["user_id"], ["t", "kind", "topic_partition", "cart_offset"],
                            [Scan("buys", "sum", "buy"), Scan("next", "next_nonnull", "bought")])
        start = F.col("kind") < 2
        found = line.where("buy = 0").groupBy(*cart, "cart_at").agg(
            F.max(F.when(start, F.col("n_before"))).alias("n_before"), F.max(F.when(start, F.col("first_before"))).alias("first_before"),
            F.max(F.when(start, F.col("buys"))).alias("low"), F.max(F.when(~start, F.col("buys"))).alias("high"), F.max(F.when(start, F.col("next"))).alias("next"))
        first = F.when(F.col("next.at") <= F.col("cart_at") + span, F.col("next.offset"))
        found = found.select(*cart, "cart_at", F.coalesce("first_before", first).alias("first_buy_offset"), (F.col("n_before") + F.col("high") - F.col("low")).alias("n_buys")).persist()
        over = F.coalesce(F.col("cart_at") + span < F.lit(_latest_time(batch)), F.lit(False))
        tables.write(found.where(over), "closed", batch_id)
        tables.replace(found.where(~over), "open", batch_id)
        found.unpersist()
        received(batch, tables, batch_id)

    run_batches(_topics(spark, {"behavior": source_dir}), process, checkpoint_dir, timeout_s)


def read_cart_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every cart event with the buys so far: those whose time is over, and the open ones."""
    tables = CarriedTables(out_dir)
    both = tables.all(spark, "closed").drop("batch_id").unionByName(tables.latest(spark, "open").drop("batch_id"))
    return both.select("user_id", "topic_partition", "cart_offset", "first_buy_offset", "n_buys")


# --------------------------------------------------------------- user visits

def run_user_visits(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, gap_min: int = 30, timeout_s: float | None = None) -> None:
    """Summarise the visits of every user: when, how many events, and which behaviors in order of appearance.

    A visit ends after ``gap_min`` minutes without an event. Open visits are carried from batch
    to batch with the position of each behavior's first appearance; finished ones leave the
    state. Records must reach the stream in arrival order across micro-batches.
    """
    tables, gap = CarriedTables(out_dir), gap_min * 60_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = behavior_rows(first_copies(batch, tables, batch_id), dedup=False)
        visits = ordered_scan(rows, ["user_id"], list(ARRIVAL_ORDER), [Scan("first", "session", "record_time", gap=gap)])
        steps = visits.groupBy("user_id", "first", "behavior").agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("at"), F.max(F.unix_micros("record_time")).alias("last"), F.count("*").alias("n_events"))
        new = steps.groupBy("user_id", "first").agg(F.max("last").alias("last"), F.sum("n_events").alias("n_events"), F.collect_list(F.struct("at", "behavior")).alias("steps"))
        old = tables.before(batch.sparkSession, "open", batch_id)
        new = new if old is None else new.unionByName(old.drop("batch_id"))
        both = merged(new, ["user_id"], gap, [F.sum("n_events").alias("n_events"), F.flatten(F.collect_list("steps")).alias("steps")], TIME_BITS)
        # of each behavior only the first appearance is kept
        names = F.array_distinct(F.transform(F.sort_array("steps"), lambda s: s["behavior"]))
        kept = F.transform(names, lambda name: F.array_min(F.filter("steps", lambda s: s["behavior"] == name)))
        both = both.withColumn("steps", kept).persist()
        over = F.coalesce(F.col("last") + gap < F.lit(_latest_time(batch)), F.lit(False))
        tables.write(both.where(over), "closed", batch_id)
        tables.replace(both.where(~over), "open", batch_id)
        both.unpersist()
        received(batch, tables, batch_id)

    run_batches(_topics(spark, {"behavior": source_dir}), process, checkpoint_dir, timeout_s)


def read_user_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finished visits and those still open."""
    tables = CarriedTables(out_dir)
    both = tables.all(spark, "closed").drop("batch_id").unionByName(tables.latest(spark, "open").drop("batch_id"))
    return both.select("user_id", F.timestamp_micros("first").alias("visit_start"), F.timestamp_micros("last").alias("visit_end"), "n_events",
                       F.array_join(F.transform("steps", lambda s: s["behavior"]), "__").alias("path"))
