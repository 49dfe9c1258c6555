"""Jobs over the user-behavior topic (CSV records ``user_id,behavior``).

A behavior row is a record whose value reads as one CSV record with exactly two
fields: a 64-bit integer user id and a non-empty behavior kept as written. Each
``(topic_partition, record_offset)`` counts once. A user's order is
``record_time, topic_partition, record_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns
from eventide.operators.scan import Scan, ordered_scan
from eventide.sources.feeds import ARRIVAL_ORDER, behavior_rows, once_per_record, read_table

ORDER = list(ARRIVAL_ORDER)


def _raw(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "behavior_feed")


def behaviors(spark: SparkSession, data_dir: str, dedup: bool = True) -> DataFrame:
    """Valid behavior rows of ``{data_dir}/behavior_feed.parquet``."""
    return behavior_rows(_raw(spark, data_dir), dedup=dedup)


# Expected-result SQL: common table expressions ending in ``beh``, the valid behavior rows.
BEHAVIOR_CTES = r"""
braw AS (SELECT DISTINCT ON (topic_partition, record_offset) * FROM behavior_feed),
bm AS (SELECT *, regexp_extract(value, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$',
                               ['f0', 'f1']) AS f FROM braw),
bu AS (SELECT *, CASE WHEN starts_with(f.f0, '"') THEN replace(f.f0[2:-2], '""', '"')
                     ELSE f.f0 END AS s0,
                CASE WHEN starts_with(f.f1, '"') THEN replace(f.f1[2:-2], '""', '"')
                     ELSE f.f1 END AS s1 FROM bm
      WHERE regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)')),
beh AS (SELECT topic_partition, record_offset, record_time,
               TRY_CAST(trim(s0) AS BIGINT) AS user_id, s1 AS behavior
        FROM bu WHERE regexp_full_match(s0, '\s*[+-]?[0-9]+\s*')
          AND TRY_CAST(trim(s0) AS BIGINT) IS NOT NULL AND s1 <> '')
"""
BEHAVIOR_ROWS_SQL = "WITH " + BEHAVIOR_CTES


# ------------------------------------------------------------- metrics

def pv_uv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct users of the behavior topic per UTC day."""
    b = behaviors(spark, data_dir)
    return (b.groupBy(F.to_date("record_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")))


PV_UV_DAILY_SQL = BEHAVIOR_ROWS_SQL + """
SELECT CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS pv,
       count(DISTINCT user_id) AS uv
FROM beh GROUP BY 1
"""


def cart_to_buy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events per day and how many are followed by a later buy of the same user."""
    b = behaviors(spark, data_dir, dedup=False)
    s = patterns.first_later(b, ["user_id"], ORDER, F.col("behavior") == "buy",
                             "record_offset", "_buy", dedup=True)
    carts = s.where(F.col("behavior") == "cart")
    return (carts.groupBy(F.to_date("record_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_cart"),
                 F.count("_buy").alias("n_converted")))


CART_TO_BUY_DAILY_SQL = BEHAVIOR_ROWS_SQL + """,
o AS (SELECT *, max(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER (
        PARTITION BY user_id ORDER BY record_time, topic_partition, record_offset
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_buy FROM beh)
SELECT CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_cart,
       count(*) FILTER (WHERE later_buy = 1) AS n_converted
FROM o WHERE behavior = 'cart' GROUP BY 1
"""


def kafka_metadata_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behavior topic as a typed table with each record's offset and broker time."""
    b = behaviors(spark, data_dir)
    return b.select("user_id", "behavior", "topic_partition",
                    F.col("record_offset").alias("off"), "record_time")


KAFKA_METADATA_COLUMNS_SQL = BEHAVIOR_ROWS_SQL + """
SELECT user_id, behavior, topic_partition, record_offset AS off,
       make_timestamp(epoch_us(record_time)) AS record_time FROM beh
"""


# -------------------------------------------------------------- tables

def latest_per_user(rows: DataFrame) -> DataFrame:
    """Each user's last behavior in the user's order, with its offset."""
    pos = F.struct(*ORDER)
    return rows.groupBy("user_id").agg(
        F.max_by("behavior", pos).alias("behavior"),
        F.max_by("record_offset", pos).alias("last_offset"),
        F.max(pos).alias("_pos"))


def upsert_latest(spark: SparkSession, batch: DataFrame, table_dir: str) -> str:
    """Merge a batch into the versioned table keyed by ``user_id``; the last row wins.

    Every merge writes a new version folder ``v=<n>``; the current version is
    the highest. The merge is a pure function of the previous version and the
    batch, so replaying a batch leaves the table unchanged.
    """
    from eventide.sources import versions
    current = versions.read_current(spark, table_dir)
    new = latest_per_user(batch)
    if current is not None:
        both = current.select("user_id", "behavior", "last_offset", "_pos").unionByName(new)
        new = both.groupBy("user_id").agg(
            F.max_by("behavior", "_pos").alias("behavior"),
            F.max_by("last_offset", "_pos").alias("last_offset"),
            F.max("_pos").alias("_pos"))
    return versions.write_next(new, table_dir)


def behavior_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the behavior topic from its earliest offset and keep a table with each
    user's latest behavior; unparsable records are counted once each and skipped."""
    from eventide.session import work_dir
    from eventide.sources import versions
    raw = _raw(spark, data_dir)
    table = work_dir(spark, "behavior-upsert") + "/latest"
    records = once_per_record(raw)
    skipped = records.count() - behavior_rows(records, dedup=False).count()
    spark.conf.set("eventide.behavior_upsert.skipped_records", str(skipped))
    upsert_latest(spark, behavior_rows(raw, dedup=False), table)
    return versions.read_current(spark, table).select("user_id", "behavior", "last_offset")


BEHAVIOR_UPSERT_JOB_SQL = BEHAVIOR_ROWS_SQL + """
SELECT user_id, arg_max(behavior, (record_time, topic_partition, record_offset)) AS behavior,
       arg_max(record_offset, (record_time, topic_partition, record_offset)) AS last_offset
FROM beh GROUP BY 1
"""


def fanout_insert(spark: SparkSession, raw: DataFrame, rows_path: str, totals_path: str) -> None:
    """One pass over the topic inserts valid rows into one table and per-behavior
    totals into a second; the totals are computed from the rows just written, so
    the topic is read once."""
    (behavior_rows(raw).select("user_id", "behavior", "record_offset")
     .write.mode("append").parquet(rows_path))
    written = spark.read.parquet(rows_path)
    (written.groupBy("behavior").agg(F.count(F.lit(1)).alias("n_records"),
                                     F.count_distinct("user_id").alias("n_users"))
     .write.mode("overwrite").parquet(totals_path))


def behavior_fanout_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fan-out insert into fresh tables and return the totals table."""
    from eventide.session import work_dir
    d = work_dir(spark, "fanout")
    fanout_insert(spark, _raw(spark, data_dir), f"{d}/rows", f"{d}/totals")
    return spark.read.parquet(f"{d}/totals")


BEHAVIOR_FANOUT_INSERT_SQL = BEHAVIOR_ROWS_SQL + """
SELECT behavior, count(*) AS n_records, count(DISTINCT user_id) AS n_users FROM beh GROUP BY 1
"""


# ------------------------------------------------------------ patterns

def pattern_buy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-stage pattern: every buy event."""
    b = behaviors(spark, data_dir)
    return b.where(F.col("behavior") == "buy").select(
        "user_id", F.col("record_offset").alias("offset"))


PATTERN_BUY_EVENTS_SQL = BEHAVIOR_ROWS_SQL + """
SELECT user_id, record_offset AS "offset" FROM beh WHERE behavior = 'buy'
"""


def pattern_cart_next_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cart event immediately followed by a buy event of the same user."""
    b = behaviors(spark, data_dir, dedup=False).select("user_id", "behavior", *ORDER)
    s = ordered_scan(b, ["user_id"], ORDER,
                     [Scan("_nb", "next", "behavior"), Scan("_no", "next", "record_offset")],
                     dedup=True)
    return (s.where((F.col("behavior") == "cart") & (F.col("_nb") == "buy"))
            .select("user_id", F.col("record_offset").alias("cart_offset"),
                    F.col("_no").alias("buy_offset")))


_SEQ = "PARTITION BY user_id ORDER BY record_time, topic_partition, record_offset"

PATTERN_CART_NEXT_BUY_SQL = BEHAVIOR_ROWS_SQL + f""",
n AS (SELECT *, lead(behavior) OVER ({_SEQ}) AS nb, lead(record_offset) OVER ({_SEQ}) AS no
      FROM beh)
SELECT user_id, record_offset AS cart_offset, no AS buy_offset FROM n
WHERE behavior = 'cart' AND nb = 'buy'
"""


def pattern_cart_followed_by_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cart event and the first later buy event of the same user."""
    b = behaviors(spark, data_dir, dedup=False).select("user_id", "behavior", *ORDER)
    s = patterns.first_later(b, ["user_id"], ORDER, F.col("behavior") == "buy",
                             "record_offset", "buy_offset", dedup=True)
    return (s.where((F.col("behavior") == "cart") & F.col("buy_offset").isNotNull())
            .select("user_id", F.col("record_offset").alias("cart_offset"), "buy_offset"))


PATTERN_CART_FOLLOWED_BY_BUY_SQL = BEHAVIOR_ROWS_SQL + f""",
n AS (SELECT *, first(CASE WHEN behavior = 'buy' THEN record_offset END IGNORE NULLS) OVER (
        {_SEQ} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS buy_offset FROM beh)
SELECT user_id, record_offset AS cart_offset, buy_offset FROM n
WHERE behavior = 'cart' AND buy_offset IS NOT NULL
"""


def pattern_cart_followed_by_any_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a cart event and any later buy event of the same user."""
    b = behaviors(spark, data_dir).select("user_id", "behavior", *ORDER)
    p = patterns.pairs_followed_by_any(b, ["user_id"], ORDER, F.col("behavior") == "cart",
                                       F.col("behavior") == "buy", "record_offset")
    return p.select("user_id", F.col("first_record_offset").alias("cart_offset"),
                    F.col("then_record_offset").alias("buy_offset"))


PATTERN_CART_FOLLOWED_BY_ANY_BUY_SQL = BEHAVIOR_ROWS_SQL + """,
o AS (SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY record_time, topic_partition, record_offset) AS pos FROM beh)
SELECT a.user_id, a.record_offset AS cart_offset, b.record_offset AS buy_offset
FROM o a JOIN o b ON a.user_id = b.user_id AND b.pos > a.pos
WHERE a.behavior = 'cart' AND b.behavior = 'buy'
"""


def _cart_runs(spark, data_dir, min_len, max_len, behavior="cart") -> DataFrame:
    b = behaviors(spark, data_dir).select("user_id", "behavior", *ORDER)
    r = patterns.ranked(b, ["user_id"], ORDER, F.col("behavior") == behavior)
    x = patterns.runs(r, ["user_id"], "rank", "record_offset", min_len, max_len)
    return x.select("user_id", F.col("first_record_offset").alias("first_offset"),
                    F.col("last_record_offset").alias("last_offset"), "n")


def pattern_cart_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly three consecutive cart events per match (other events ignored)."""
    return _cart_runs(spark, data_dir, 3, 3)


def _runs_sql(behavior: str, lo: int, hi: int | None) -> str:
    cap = f"AND b.r - a.r + 1 <= {hi}" if hi else ""
    return BEHAVIOR_ROWS_SQL + f""",
c AS (SELECT user_id, record_offset, row_number() OVER ({_SEQ}) AS r FROM beh
      WHERE behavior = '{behavior}')
SELECT a.user_id, a.record_offset AS first_offset, b.record_offset AS last_offset,
       CAST(b.r - a.r + 1 AS INTEGER) AS n
FROM c a JOIN c b ON a.user_id = b.user_id AND b.r - a.r + 1 >= {lo} {cap}
"""


PATTERN_CART_TIMES_SQL = _runs_sql("cart", 3, 3)


def pattern_cart_times_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two to four consecutive cart events; every length is a match."""
    return _cart_runs(spark, data_dir, 2, 4)


PATTERN_CART_TIMES_RANGE_SQL = _runs_sql("cart", 2, 4)


def pattern_cart_one_or_more(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of one or more consecutive cart events (k carts give k(k+1)/2)."""
    return _cart_runs(spark, data_dir, 1, None)


PATTERN_CART_ONE_OR_MORE_SQL = _runs_sql("cart", 1, None)


def pattern_views_until_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of one or more view events inside the segments that buy events cut
    each user's sequence into (the buy ends the loop and is not part of it)."""
    b = behaviors(spark, data_dir).select("user_id", "behavior", *ORDER)
    b = b.withColumn("_is_buy", F.when(F.col("behavior") == "buy", 1).otherwise(0))
    seg = ordered_scan(b, ["user_id"], ORDER, [Scan("_seg", "sum", "_is_buy")])
    r = patterns.ranked(seg, ["user_id", "_seg"], ORDER, F.col("behavior") == "view")
    x = patterns.runs(r, ["user_id", "_seg"], "rank", "record_offset", 1, None)
    return x.select("user_id", F.col("first_record_offset").alias("first_offset"),
                    F.col("last_record_offset").alias("last_offset"), "n")


PATTERN_VIEWS_UNTIL_BUY_SQL = BEHAVIOR_ROWS_SQL + f""",
s AS (SELECT *, sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER ({_SEQ}) AS seg FROM beh),
c AS (SELECT user_id, seg, record_offset, row_number() OVER (PARTITION BY user_id, seg
             ORDER BY record_time, topic_partition, record_offset) AS r
      FROM s WHERE behavior = 'view')
SELECT a.user_id, a.record_offset AS first_offset, b.record_offset AS last_offset,
       CAST(b.r - a.r + 1 AS INTEGER) AS n
FROM c a JOIN c b ON a.user_id = b.user_id AND a.seg = b.seg AND b.r >= a.r
"""


def pattern_skip_to_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of one to three views with skip-to-next: of the matches starting at an
    event only the first completed one (the single view) is kept."""
    b = behaviors(spark, data_dir)
    v = b.where(F.col("behavior") == "view")
    return v.select("user_id", F.col("record_offset").alias("first_offset"),
                    F.col("record_offset").alias("last_offset"), F.lit(1).alias("n"))


PATTERN_SKIP_TO_NEXT_SQL = BEHAVIOR_ROWS_SQL + """
SELECT user_id, record_offset AS first_offset, record_offset AS last_offset, 1 AS n
FROM beh WHERE behavior = 'view'
"""


def pattern_select_views_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two consecutive view events, then the very next event a buy; each match
    becomes one row with the view offsets and the buy offset."""
    b = behaviors(spark, data_dir, dedup=False).select("user_id", "behavior", *ORDER)
    b = b.withColumn("_view_off", F.when(F.col("behavior") == "view", F.col("record_offset")))
    s = ordered_scan(b, ["user_id"], ORDER,
                     [Scan("_pv", "last_nonnull_excl", "_view_off"),
                      Scan("_nb", "next", "behavior"), Scan("_no", "next", "record_offset")],
                     dedup=True)
    hit = (F.col("behavior") == "view") & F.col("_pv").isNotNull() & (F.col("_nb") == "buy")
    return s.where(hit).select("user_id", F.array("_pv", "record_offset").alias("view_offsets"),
                               F.col("_no").alias("buy_offset"))


PATTERN_SELECT_VIEWS_BUY_SQL = BEHAVIOR_ROWS_SQL + f""",
n AS (SELECT *, lead(behavior) OVER ({_SEQ}) AS nb, lead(record_offset) OVER ({_SEQ}) AS no
      FROM beh),
v AS (SELECT *, lag(record_offset) OVER ({_SEQ}) AS pv FROM n WHERE behavior = 'view')
SELECT user_id, [pv, record_offset] AS view_offsets, no AS buy_offset FROM v
WHERE pv IS NOT NULL AND nb = 'buy'
"""


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered, missing and out-of-order records of both topics, per partition.

    Every record counts, whether or not its value parses.
    """
    topics = [read_table(spark, data_dir, f"{t}_feed").select(F.lit(t).alias("topic"), *ARRIVAL_ORDER)
              for t in ("chat", "behavior")]
    key = ["topic", "topic_partition"]
    records = topics[0].unionByName(topics[1]).groupBy(*key, "record_offset").agg(
        F.min("record_time").alias("record_time"), F.count(F.lit(1)).alias("n"))
    s = ordered_scan(records, key, ["record_offset"], [Scan("_before", "prev", "record_time")])
    first, last, n = F.min("record_offset"), F.max("record_offset"), F.count(F.lit(1))
    return s.groupBy(*key).agg(
        first.alias("first_offset"), last.alias("last_offset"), n.alias("n_records"),
        (F.sum("n") - n).alias("n_copies"), (last - first + 1 - n).alias("n_missing"),
        F.count_if(F.unix_micros("record_time") < F.col("_before")).alias("n_backward"))


TOPIC_DELIVERY_AUDIT_SQL = """
WITH r AS (SELECT 'chat' AS topic, topic_partition, record_offset, record_time FROM chat_feed
           UNION ALL SELECT 'behavior', topic_partition, record_offset, record_time FROM behavior_feed),
d AS (SELECT topic, topic_partition, record_offset AS o, min(record_time) AS t, count(*) AS n
      FROM r GROUP BY 1, 2, 3),
p AS (SELECT *, lag(t) OVER (PARTITION BY topic, topic_partition ORDER BY o) AS before FROM d)
SELECT topic, topic_partition, min(o) AS first_offset, max(o) AS last_offset, count(*) AS n_records,
       CAST(sum(n) - count(*) AS BIGINT) AS n_copies, max(o) - min(o) + 1 - count(*) AS n_missing,
       count(*) FILTER (t < before) AS n_backward
FROM p GROUP BY 1, 2
"""


# ------------------------------------------------------------- retention

def user_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users first seen on a day (UTC) come back on each later day.

    Rows shrink to one per user and day first; the first day then comes from a grouped minimum.
    """
    days = behaviors(spark, data_dir).select("user_id", F.to_date("record_time").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    seen = first.select("cohort_day", F.explode("days").alias("day"))
    back = seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count("*").alias("n_users"))
    size = back.where("day_no = 0").select(F.col("cohort_day").alias("_day"), F.col("n_users").alias("cohort_size"))
    return back.join(size, F.col("cohort_day") == F.col("_day")).select("cohort_day", "day_no", "n_users", "cohort_size")


USER_RETENTION_DAILY_SQL = BEHAVIOR_ROWS_SQL + """,
d AS (SELECT DISTINCT user_id, CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day FROM beh),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS n_users,
       (SELECT count(*) FROM c AS s WHERE s.cohort_day = c.cohort_day) AS cohort_size
FROM d JOIN c USING (user_id) GROUP BY 1, 2
"""
