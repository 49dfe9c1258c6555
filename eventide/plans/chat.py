"""Jobs over the chat topic (``user:message:millis`` records).

A chat row is a record whose value splits on ``:`` into exactly three fields
with a non-empty user and an all-digit millis; each ``(topic_partition,
record_offset)`` counts once. Arrival order is ``record_time, topic_partition,
record_offset``. Jobs that depend on arrival order use the ordered scan, which
also drops redelivered copies inside its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import text
from eventide.operators import windows
from eventide.operators.lateness import LATE, ON_TIME, TOO_LATE, lateness, with_watermark
from eventide.operators.scan import Scan, ordered_scan
from eventide.operators.sessions import session_summary
from eventide.plans.behavior import BEHAVIOR_CTES
from eventide.sources.feeds import (ARRIVAL_ORDER, behavior_rows, chat_parse_status, chat_rows,
                                    once_per_record, read_table)

ORDER = list(ARRIVAL_ORDER)


def _raw(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "chat_feed")


def chats(spark: SparkSession, data_dir: str, dedup: bool = True) -> DataFrame:
    """Valid chat rows of ``{data_dir}/chat_feed.parquet``."""
    return chat_rows(_raw(spark, data_dir), dedup=dedup)


# Expected-result SQL: common table expressions ending in ``chat``, the valid chat rows.
CHAT_CTES = """
craw AS (SELECT DISTINCT ON (topic_partition, record_offset) * FROM chat_feed),
csp AS (SELECT *, string_split(value, ':') AS parts FROM craw),
chat AS (
  SELECT topic_partition, record_offset, record_time, parts[1] AS "user",
         parts[2] AS message, make_timestamp(TRY_CAST(parts[3] AS BIGINT) * 1000) AS ts
  FROM csp
  WHERE value <> '' AND len(parts) = 3 AND parts[1] <> ''
    AND regexp_full_match(parts[3], '[0-9]+'))
"""
CHAT_ROWS_SQL = "WITH " + CHAT_CTES

_WM = ("max(epoch_us(ts)) OVER (ORDER BY record_time, topic_partition, record_offset "
       "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")


def _wstart(col: str, seconds: int) -> str:
    step = seconds * 1_000_000
    return f"make_timestamp(epoch_us({col}) - epoch_us({col}) % {step})"


# ------------------------------------------------------------- validation

def chat_parse_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record once, labelled valid (``error`` null) or with the first rule it
    breaks; the invalid records are written to a quarantine table first."""
    from eventide.session import work_dir
    return validate_chat_job(spark, _raw(spark, data_dir),
                             work_dir(spark, "chat-validate") + "/quarantine")


CHAT_PARSE_VALIDATE_SQL = """
WITH raw AS (SELECT DISTINCT ON (topic_partition, record_offset) * FROM chat_feed),
sp AS (SELECT *, string_split(value, ':') AS parts FROM raw),
e AS (SELECT *, CASE WHEN value = '' THEN 'empty'
                     WHEN len(parts) <> 3 THEN 'field_count'
                     WHEN parts[1] = '' THEN 'empty_user'
                     WHEN NOT regexp_full_match(parts[3], '[0-9]+') THEN 'bad_millis'
                END AS error FROM sp)
SELECT topic_partition, record_offset,
       CASE WHEN error IS NULL THEN parts[1] END AS "user",
       CASE WHEN error IS NULL THEN parts[2] END AS message,
       CASE WHEN error IS NULL THEN make_timestamp(TRY_CAST(parts[3] AS BIGINT) * 1000) END AS ts,
       error
FROM e
"""


def validate_chat_job(spark: SparkSession, raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Label every record and append the invalid ones, with their position, to a quarantine."""
    s = chat_parse_status(raw)
    (s.where(F.col("error").isNotNull())
     .select("topic_partition", "record_offset", "record_time", "value", "error")
     .write.mode("append").parquet(quarantine_path))
    return s.select("topic_partition", "record_offset", "user", "message", "ts", "error")


# ----------------------------------------------------- per-user numbering

def chat_sequence_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's messages in arrival order and tag them ``[MESSAGE][n]``."""
    s = ordered_scan(chats(spark, data_dir, dedup=False), ["user"], ORDER,
                     [Scan("n", "count")], dedup=True)
    return s.select("topic_partition", "record_offset", "user", "n",
                    text.sequence_tag(F.col("message"), F.col("n")).alias("tag"))


CHAT_SEQUENCE_TAGS_SQL = CHAT_ROWS_SQL + """
SELECT topic_partition, record_offset, "user",
       row_number() OVER w AS n,
       '[' || upper(message) || '][' || CAST(row_number() OVER w AS VARCHAR) || ']' AS tag
FROM chat
WINDOW w AS (PARTITION BY "user" ORDER BY record_time, topic_partition, record_offset)
"""


def chat_idle_reset_counter(spark: SparkSession, data_dir: str, ttl_s: int = 10) -> DataFrame:
    """Per-user counter that expires ``ttl_s`` after the user's previous message.

    A row whose gap to the user's previous row (by arrival time) is ``ttl_s`` or
    more starts again at one.
    """
    c = chats(spark, data_dir, dedup=False)
    s = ordered_scan(c, ["user"], ORDER,
                     [Scan("_s", "session", "record_time", gap=ttl_s * 1_000_000, strict=False)],
                     dedup=True)
    return s.select("topic_partition", "record_offset", "user", F.col("_s_pos").alias("count"))


CHAT_IDLE_RESET_COUNTER_SQL = CHAT_ROWS_SQL + """,
g AS (SELECT *, row_number() OVER w AS rn,
             CASE WHEN lag(record_time) OVER w IS NULL
                    OR record_time - lag(record_time) OVER w >= INTERVAL 10 SECOND
                  THEN 1 ELSE 0 END AS reset
      FROM chat WINDOW w AS (PARTITION BY "user"
                             ORDER BY record_time, topic_partition, record_offset)),
h AS (SELECT *, max(CASE WHEN reset = 1 THEN rn END) OVER (PARTITION BY "user"
             ORDER BY record_time, topic_partition, record_offset) AS last_reset FROM g)
SELECT topic_partition, record_offset, "user", rn - last_reset + 1 AS count FROM h
"""


# ------------------------------------------------------------- watermarks

def watermark_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's watermark (greatest earlier event time minus 3 s and 1 ms) and
    whether the row is behind it."""
    w = with_watermark(chats(spark, data_dir, dedup=False), ORDER, "ts", 3001, dedup=True)
    return w.select("topic_partition", "record_offset", "ts", "wm",
                    F.coalesce(F.col("ts") <= F.col("wm"), F.lit(False)).alias("behind"))


WATERMARK_LAG_AUDIT_SQL = CHAT_ROWS_SQL + f""",
w AS (SELECT *, make_timestamp({_WM} - 3001000) AS wm FROM chat)
SELECT topic_partition, record_offset, ts, wm, coalesce(ts <= wm, false) AS behind FROM w
"""


def _kept_window_counts(spark, data_dir, delay_ms: int, size_s: int) -> DataFrame:
    w = with_watermark(chats(spark, data_dir, dedup=False), ORDER, "ts", delay_ms, dedup=True)
    w = windows.tumble(w, "ts", size_s)
    kept = F.col("wm").isNull() | (F.col("wm") < F.col("window_end"))
    return w.withColumn("_kept", kept)


def chat_monotonic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per user in 10 s windows, assuming in-order time (no delay)."""
    w = _kept_window_counts(spark, data_dir, 0, 10).where("_kept")
    return (w.groupBy("user", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_msgs")))


def _kept_sql(delay_us: int, size_s: int) -> str:
    return CHAT_ROWS_SQL + f""",
w AS (SELECT *, {_wstart('ts', size_s)} AS window_start,
             {_wstart('ts', size_s)} + INTERVAL {size_s} SECOND AS window_end,
             make_timestamp({_WM} - {delay_us}) AS wm FROM chat),
k AS (SELECT *, (wm IS NULL OR wm < window_end) AS kept FROM w)
"""


CHAT_MONOTONIC_WINDOWS_SQL = _kept_sql(0, 10) + """
SELECT "user", window_start, window_end, count(*) AS n_msgs
FROM k WHERE kept GROUP BY 1, 2, 3
"""


def chat_bounded_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per user in 10 s windows with a 3 s out-of-order bound; rows of
    closed windows are dropped and counted."""
    w = _kept_window_counts(spark, data_dir, 3000, 10)
    g = (w.groupBy("user", "window_start", "window_end")
         .agg(F.count_if(F.col("_kept")).alias("n_msgs"),
              F.count_if(~F.col("_kept")).alias("n_dropped")))
    return g.where(F.col("n_msgs") > 0)


CHAT_BOUNDED_DELAY_WINDOWS_SQL = _kept_sql(3_000_000, 10) + """
SELECT "user", window_start, window_end, count(*) FILTER (WHERE kept) AS n_msgs,
       count(*) FILTER (WHERE NOT kept) AS n_dropped
FROM k GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE kept) > 0
"""


def _late_rows(chat: DataFrame) -> DataFrame:
    w = with_watermark(chat, ORDER, "ts", 1000, dedup=True)
    w = windows.tumble(w, "ts", 10)
    return w.withColumn("_class", lateness(F.col("wm"), F.col("window_end"), 5000))


def _late_windows(rows: DataFrame) -> DataFrame:
    kept = rows.where(F.col("_class") != TOO_LATE)
    pos = F.struct("record_time", "topic_partition", "record_offset")
    return (kept.groupBy("user", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_class") == LATE).alias("n_late"),
                 F.max_by("message", pos).alias("last_message")))


def chat_late_window_job_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window results of the late-data job, computed without writing anything."""
    return _late_windows(_late_rows(chats(spark, data_dir, dedup=False)))


def late_window_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse chat records and count messages per user in 10 s windows with a 1 s
    delay and 5 s allowed lateness.

    Writes three tables under ``out_dir``: ``quarantine`` (records that do not
    parse, with their position), ``too_late`` (the side output of rows that came
    after their window closed for good) and ``windows`` (the results). Both come from
    ``classified``, where every row is stored once with its watermark and class.
    """
    status = chat_parse_status(raw)
    (status.where(F.col("error").isNotNull())
     .select("topic_partition", "record_offset", "record_time", "value", "error")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    _late_rows(chat_rows(raw, dedup=False)).write.mode("overwrite").parquet(f"{out_dir}/classified")
    rows = raw.sparkSession.read.parquet(f"{out_dir}/classified")
    (rows.where(F.col("_class") == TOO_LATE)
     .select("topic_partition", "record_offset", "user", "message", "ts", "wm",
             "window_start", "window_end")
     .write.mode("overwrite").parquet(f"{out_dir}/too_late"))
    _late_windows(rows).write.mode("overwrite").parquet(f"{out_dir}/windows")
    return {k: f"{out_dir}/{k}" for k in ("quarantine", "too_late", "windows")}


def chat_late_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the late-data job into a fresh folder and read back its window table."""
    from eventide.session import work_dir
    out = late_window_job(spark, _raw(spark, data_dir), work_dir(spark, "late-window"))
    return spark.read.parquet(out["windows"])


CHAT_LATE_WINDOW_JOB_SQL = CHAT_ROWS_SQL + f""",
w AS (SELECT *, {_wstart('ts', 10)} AS window_start,
             {_wstart('ts', 10)} + INTERVAL 10 SECOND AS window_end,
             make_timestamp({_WM} - 1000000) AS wm FROM chat),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < window_end + INTERVAL 5 SECOND)
SELECT "user", window_start, window_end, count(*) AS n_rows,
       count(*) FILTER (WHERE wm >= window_end) AS n_late,
       arg_max(message, (record_time, topic_partition, record_offset)) AS last_message
FROM k GROUP BY 1, 2, 3
"""


def add_late_rows(published: DataFrame, too_late: DataFrame) -> DataFrame:
    """Published window counts with the rows that came too late added, each once.

    ``n_added`` says how many of ``n_msgs`` were added, so a repeated correction
    replaces the earlier one.
    """
    key = ["user", "window_start", "window_end"]
    late = too_late.groupBy(*key).agg(F.count(F.lit(1)).alias("n_late"))
    first = F.coalesce(F.col("n_msgs") - F.col("n_added"), F.lit(0))
    added = F.coalesce("n_late", F.lit(0))
    return published.join(late, key, "full").select(*key, (first + added).alias("n_msgs"), added.alias("n_added"))


def chat_late_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the counts of the late-data job, then correct the published table with
    its side output of rows that came too late."""
    from eventide.session import work_dir
    from eventide.sources import versions
    folder = work_dir(spark, "late-backfill")
    out = late_window_job(spark, _raw(spark, data_dir), folder)
    counts = spark.read.parquet(out["windows"]).select(
        "user", "window_start", "window_end", F.col("n_rows").alias("n_msgs"), F.lit(0).cast("bigint").alias("n_added"))
    versions.write_next(counts, f"{folder}/published")
    corrected = add_late_rows(versions.read_current(spark, f"{folder}/published"), spark.read.parquet(out["too_late"]))
    versions.write_next(corrected, f"{folder}/published")
    return versions.read_current(spark, f"{folder}/published")


CHAT_LATE_BACKFILL_JOB_SQL = CHAT_ROWS_SQL + f""",
w AS (SELECT "user", {_wstart('ts', 10)} AS window_start,
             {_wstart('ts', 10)} + INTERVAL 10 SECOND AS window_end,
             make_timestamp({_WM} - 1000000) AS wm FROM chat)
SELECT "user", window_start, window_end, count(*) AS n_msgs,
       count(*) FILTER (wm >= window_end + INTERVAL 5 SECOND) AS n_added
FROM w GROUP BY 1, 2, 3
"""


def chat_lateness_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: rows on time, late but accepted and too late
    (1 s delay, 10 s windows, 5 s lateness)."""
    r = _late_rows(chats(spark, data_dir, dedup=False))
    return (r.groupBy(windows.floor_time(F.col("record_time"), 3600).alias("hour_start"))
            .agg(F.count_if(F.col("_class") == ON_TIME).alias("n_on_time"),
                 F.count_if(F.col("_class") == LATE).alias("n_late"),
                 F.count_if(F.col("_class") == TOO_LATE).alias("n_too_late")))


CHAT_LATENESS_BY_HOUR_SQL = CHAT_ROWS_SQL + f""",
w AS (SELECT *, {_wstart('ts', 10)} + INTERVAL 10 SECOND AS window_end,
             make_timestamp({_WM} - 1000000) AS wm FROM chat)
SELECT {_wstart('record_time', 3600)} AS hour_start,
       count(*) FILTER (WHERE wm IS NULL OR wm < window_end) AS n_on_time,
       count(*) FILTER (WHERE wm >= window_end AND wm < window_end + INTERVAL 5 SECOND)
         AS n_late,
       count(*) FILTER (WHERE wm >= window_end + INTERVAL 5 SECOND) AS n_too_late
FROM w GROUP BY 1
"""


def chat_marker_windows(spark: SparkSession, data_dir: str, marker: str = "GameOver") -> DataFrame:
    """Messages per user in 3 s windows whose event time moves only at marker messages.

    The watermark is the greatest ``ts - 1 ms`` over earlier marker rows.
    """
    c = chats(spark, data_dir, dedup=False)
    is_marker = F.col("message") == marker
    w = with_watermark(c, ORDER, "ts",
                       progress=F.when(is_marker, F.unix_micros("ts") - 1000), dedup=True)
    w = windows.tumble(w.where(~is_marker), "ts", 3)
    kept = F.col("wm").isNull() | (F.col("wm") < F.col("window_end"))
    return (w.where(kept).groupBy("user", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_msgs")))


CHAT_MARKER_WINDOWS_SQL = CHAT_ROWS_SQL + f""",
w AS (SELECT *, {_wstart('ts', 3)} AS window_start,
             {_wstart('ts', 3)} + INTERVAL 3 SECOND AS window_end,
             make_timestamp(max(CASE WHEN message = 'GameOver' THEN epoch_us(ts) - 1000 END)
               OVER (ORDER BY record_time, topic_partition, record_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS wm FROM chat)
SELECT "user", window_start, window_end, count(*) AS n_msgs
FROM w WHERE message <> 'GameOver' AND (wm IS NULL OR wm < window_end) GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------- windows

def chat_window_all_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct users over all users in 10 s windows."""
    w = windows.tumble(chats(spark, data_dir).select("user", "ts"), "ts", 10)
    return (w.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_msgs"), F.count_distinct("user").alias("n_users")))


CHAT_WINDOW_ALL_COUNTS_SQL = CHAT_ROWS_SQL + f"""
SELECT {_wstart('ts', 10)} AS window_start, {_wstart('ts', 10)} + INTERVAL 10 SECOND AS window_end,
       count(*) AS n_msgs, count(DISTINCT "user") AS n_users
FROM chat GROUP BY 1, 2
"""


def chat_window_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 10 s window, the window bounds and its messages in arrival order."""
    w = windows.tumble(chats(spark, data_dir), "ts", 10)
    item = F.struct("record_time", "topic_partition", "record_offset", "message")
    return (w.groupBy("user", "window_start", "window_end")
            .agg(F.transform(F.sort_array(F.collect_list(item)), lambda x: x["message"])
                 .alias("messages")))


CHAT_WINDOW_MESSAGES_SQL = CHAT_ROWS_SQL + f"""
SELECT "user", {_wstart('ts', 10)} AS window_start,
       {_wstart('ts', 10)} + INTERVAL 10 SECOND AS window_end,
       list(message ORDER BY record_time, topic_partition, record_offset) AS messages
FROM chat GROUP BY 1, 2, 3
"""


def chat_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per user in 5 s windows sliding by 2 s on the broker arrival time."""
    w = windows.hop(chats(spark, data_dir).select("user", "record_time"), "record_time", 5, 2)
    return (w.groupBy("user", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_msgs")))


CHAT_ARRIVAL_WINDOWS_SQL = CHAT_ROWS_SQL + """,
b AS (SELECT "user", epoch_us(record_time) AS us,
             epoch_us(record_time) - epoch_us(record_time) % 2000000 AS s0 FROM chat),
x AS (SELECT "user", s0 - k * 2000000 AS s FROM b, range(0, 3) t(k)
      WHERE s0 - k * 2000000 + 5000000 > us)
SELECT "user", make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       count(*) AS n_msgs
FROM x GROUP BY 1, 2, 3
"""


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions that close after a 5 s gap in event time."""
    c = chats(spark, data_dir).select("user", "ts").where("ts IS NOT NULL")
    return session_summary(c, ["user"], "ts", 5, [F.count(F.lit(1)).alias("n_msgs")])


def _sessions_sql(keys: str, extra: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return CHAT_ROWS_SQL + f""",
f AS (SELECT *, CASE WHEN lag(ts) OVER (o) IS NULL
                       OR ts - lag(ts) OVER (o) > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS new
      FROM chat WINDOW o AS ({part} ORDER BY ts, topic_partition, record_offset)),
s AS (SELECT *, sum(new) OVER ({part} ORDER BY ts, topic_partition, record_offset) AS sid FROM f)
SELECT {sel}min(ts) AS session_start, max(ts) + INTERVAL 5 SECOND AS session_end,
       count(*) AS n_msgs{extra}
FROM s GROUP BY {sel}sid
"""


CHAT_SESSIONS_SQL = _sessions_sql('"user"', "")


def chat_sessions_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the whole chat stream, all users together, with a 5 s gap."""
    c = chats(spark, data_dir).select("user", "ts").where("ts IS NOT NULL")
    return session_summary(c, [], "ts", 5, [F.count(F.lit(1)).alias("n_msgs"),
                                            F.count_distinct("user").alias("n_users")])


CHAT_SESSIONS_ALL_SQL = _sessions_sql("", ', count(DISTINCT "user") AS n_users')


# ------------------------------------------------------------ text jobs

def message_length_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat message followed by ``--`` and its length in code points."""
    c = chats(spark, data_dir)
    return c.select("topic_partition", "record_offset",
                    text.length_tag(F.col("message")).alias("tagged"))


MESSAGE_LENGTH_TAG_SQL = CHAT_ROWS_SQL + """
SELECT topic_partition, record_offset, message || '--' || CAST(length(message) AS VARCHAR) AS tagged
FROM chat
"""


def word_counts(chat: DataFrame) -> DataFrame:
    """Occurrences of each white-space separated word of ``message``."""
    return (chat.select(F.explode(text.words(F.col("message"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>n`` text lines into the folder ``path``."""
    (counts.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
     .write.mode("overwrite").text(path))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(F.get(parts, 0).alias("word"),
                                        F.get(parts, 1).cast("bigint").alias("n"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packaged batch job: count the words of all chat messages, write them
    as text files and read the written counts back."""
    from eventide.session import work_dir
    out = work_dir(spark, "word-count") + "/counts"
    write_word_counts(word_counts(chats(spark, data_dir)), out)
    return read_word_counts(spark, out)


WORD_COUNT_JOB_SQL = CHAT_ROWS_SQL + r""",
w AS (SELECT unnest(regexp_split_to_array(message, '\s+')) AS word FROM chat)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1
"""


def side_outputs(chat: DataFrame) -> dict[str, DataFrame]:
    """Words routed by length: ``main`` gets every word upper-cased; words of one
    and two code points also go, lower-cased, to ``side1`` and ``side2``."""
    w = chat.select(F.explode(text.words(F.col("message"))).alias("w"))
    n = F.char_length("w")
    tag = F.when(n == 1, F.lit("side1")).when(n == 2, F.lit("side2"))
    tagged = w.select(F.upper("w").alias("upper"), F.lower("w").alias("lower"), tag.alias("tag"))
    main = tagged.groupBy(F.col("upper").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    sides = {
        name: (tagged.where(F.col("tag") == name).groupBy(F.col("lower").alias("word"))
               .agg(F.count(F.lit(1)).alias("n")))
        for name in ("side1", "side2")}
    return {"main": main, **sides}


def side_output_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three outputs of the split as one table tagged by output name."""
    outs = side_outputs(chats(spark, data_dir))
    parts = [df.select(F.lit(name).alias("output"), "word", "n") for name, df in outs.items()]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


SIDE_OUTPUT_SPLIT_SQL = CHAT_ROWS_SQL + r""",
w AS (SELECT unnest(regexp_split_to_array(message, '\s+')) AS w FROM chat),
v AS (SELECT w FROM w WHERE w <> '')
SELECT 'main' AS output, upper(w) AS word, count(*) AS n FROM v GROUP BY 2
UNION ALL SELECT 'side1', lower(w), count(*) FROM v WHERE length(w) = 1 GROUP BY 2
UNION ALL SELECT 'side2', lower(w), count(*) FROM v WHERE length(w) = 2 GROUP BY 2
"""


def observed_words(chat: DataFrame):
    """Words of each message split on single spaces, with the number of empty
    tokens met reported as a job metric (``Observation`` named ``tokens``)."""
    from pyspark.sql import Observation
    obs = Observation("tokens")
    toks = chat.select(F.explode(text.space_tokens(F.col("message"))).alias("token"))
    toks = toks.observe(obs, F.count_if(F.col("token") == "").alias("n_empty"),
                        F.count_if(F.col("token") != "").alias("n_words"))
    return toks.where(F.col("token") != "").withColumnRenamed("token", "word"), obs


def observe_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the words of all messages (split on single spaces) and report, as job
    metrics of that same write, the words passed on and the empty tokens met."""
    from eventide.session import work_dir
    words, obs = observed_words(chats(spark, data_dir))
    words.write.mode("overwrite").parquet(work_dir(spark, "observed-words") + "/words")
    m = obs.get
    return spark.createDataFrame([(int(m.get("n_words") or 0), int(m.get("n_empty") or 0))],
                                 "n_words bigint, n_empty bigint")


OBSERVE_EMPTY_TOKENS_SQL = CHAT_ROWS_SQL + """,
t AS (SELECT unnest(string_split(message, ' ')) AS tok FROM chat)
SELECT count(*) FILTER (WHERE tok <> '') AS n_words, count(*) FILTER (WHERE tok = '') AS n_empty
FROM t
"""


# ------------------------------------------------------------ relays

def upper_messages(raw: DataFrame) -> DataFrame:
    """Every record once with its value upper-cased (full Unicode mapping)."""
    r = once_per_record(raw)
    return r.select("topic_partition", "record_offset", F.upper("value").alias("value"))


def kafka_upper_relay(spark: SparkSession, data_dir: str, servers: str | None = None,
                      topic: str = "chat_upper") -> DataFrame:
    """Relay every record of the chat topic, from its earliest offset, to another
    topic with the value upper-cased; returns the messages read back.

    The source position travels as the message key (``partition:offset``), so
    a consumer can drop the copies an at-least-once retry may publish.
    """
    from eventide.session import work_dir
    from eventide.sources import kafka
    msgs = upper_messages(_raw(spark, data_dir))
    landing = None if servers else work_dir(spark, "upper-relay") + "/topic"
    key = F.concat_ws(":", F.col("topic_partition").cast("string"),
                      F.col("record_offset").cast("string"))
    kafka.publish(msgs.select(key.alias("key"), "value"), topic, servers=servers,
                  landing_dir=landing)
    back = kafka.read_published(spark, topic, servers=servers, landing_dir=landing)
    parts = F.split(F.col("key"), ":", 2)
    return back.select(F.get(parts, 0).cast("int").alias("topic_partition"),
                       F.get(parts, 1).cast("bigint").alias("record_offset"), "value")


KAFKA_UPPER_RELAY_SQL = """
SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset,
       upper(value) AS value
FROM chat_feed
"""


def layout_by_key(chat: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write chat rows so all rows of one user sit in one file.

    Rows are hash-partitioned by user and each task writes one file, so a user
    never spans files.
    """
    n = num_files or int(chat.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (chat.repartition(n, "user").sortWithinPartitions("user", *ORDER)
     .select("user", "ts", "message", "topic_partition", "record_offset")
     .write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path))


def layout_by_key_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the chat rows out by user, write them and read the files back."""
    from eventide.session import work_dir
    out = work_dir(spark, "layout") + "/by_user"
    layout_by_key(chats(spark, data_dir), out)
    return spark.read.parquet(out)


LAYOUT_BY_KEY_WRITE_SQL = CHAT_ROWS_SQL + """
SELECT "user", ts, message, topic_partition, record_offset FROM chat
"""


def union_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat rows and behavior rows merged into one user-event feed, duplicates kept."""
    c = chats(spark, data_dir).select(
        F.lit("chat").alias("source"), "user", F.col("ts").alias("event_time"),
        F.col("message").alias("detail"))
    b = behavior_rows(read_table(spark, data_dir, "behavior_feed")).select(
        F.lit("behavior").alias("source"), F.col("user_id").cast("string").alias("user"),
        F.col("record_time").alias("event_time"), F.col("behavior").alias("detail"))
    return c.unionByName(b)


UNION_USER_EVENTS_SQL = "WITH " + CHAT_CTES + ", " + BEHAVIOR_CTES + """
SELECT 'chat' AS source, "user", ts AS event_time, message AS detail FROM chat
UNION ALL
SELECT 'behavior', CAST(user_id AS VARCHAR), make_timestamp(epoch_us(record_time)), behavior
FROM beh
"""


# ------------------------------------------------------------ encryption

def encrypt_records(records: DataFrame, key: Column) -> DataFrame:
    """Each record, its position and value together, as AES-GCM ciphertext in
    base64 without line breaks (``cipher``). ``aes_encrypt`` raises on a bad key,
    so a failed encryption fails the job instead of writing plaintext."""
    plain = F.concat_ws("\t", F.col("topic_partition").cast("string"),
                        F.col("record_offset").cast("string"), "value")
    b64 = F.regexp_replace(F.base64(F.aes_encrypt(plain, key, F.lit("GCM"))), r"[\r\n]", "")
    return records.select(b64.alias("cipher"))


def write_encrypted(records: DataFrame, key: Column, path: str) -> None:
    """Write one line of base64 ciphertext per record."""
    encrypt_records(records, key).write.mode("overwrite").text(path)


def read_encrypted(spark: SparkSession, path: str, key: Column) -> DataFrame:
    """Read the lines back and decrypt them; a line that fails gives a row of nulls."""
    plain = F.try_aes_decrypt(F.try_to_binary("value", F.lit("base64")), key, F.lit("GCM"))
    parts = F.split("plain", "\t", 3)
    return spark.read.text(path).select(plain.cast("string").alias("plain")).select(
        F.get(parts, 0).cast("int").alias("topic_partition"),
        F.get(parts, 1).cast("bigint").alias("record_offset"), F.get(parts, 2).alias("value"))


def encrypted_relay_job(spark: SparkSession, data_dir: str, key_hex: str | None = None) -> DataFrame:
    """Encrypt every chat value under a 128-bit key, write the lines, read them
    back and decrypt them.

    The key comes from the argument, else from the session setting
    ``eventide.relay.key`` (hex), else a fresh random key for this run.
    """
    import os
    from eventide.session import work_dir
    key_hex = key_hex or spark.conf.get("eventide.relay.key", None) or os.urandom(16).hex()
    key = F.unhex(F.lit(key_hex))
    out = work_dir(spark, "encrypted-relay") + "/lines"
    write_encrypted(once_per_record(_raw(spark, data_dir)), key, out)
    return read_encrypted(spark, out, key)


ENCRYPTED_RELAY_JOB_SQL = """
SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, value
FROM chat_feed
"""


# ------------------------------------------------------- user callbacks

def _word_rows(rec: dict, state: dict):
    """Callback of ``row_callback_process``: one output row per word of a message."""
    state["rows"] += 1
    for w in str(rec["message"]).split():
        yield (rec["topic_partition"], rec["record_offset"], state["task"], w)


def _task_state(task: int) -> dict:
    return {"task": task, "rows": 0}


def row_callback_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a per-row callback with per-task setup and teardown over the chat
    messages, emitting one row per word with the index of the task that made it."""
    from eventide.operators.dataflow import process_rows
    c = chats(spark, data_dir).select("topic_partition", "record_offset", "message")
    return process_rows(c, _word_rows,
                        "topic_partition int, record_offset bigint, task int, word string",
                        setup=_task_state, teardown=dict.clear)


def _count_for_key(key, pdf):
    import pandas as pd
    return pd.DataFrame({"word": [key[0]], "n": [int(pdf["n"].sum())]})


def keyed_callback_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a key-aware callback over chat words keyed by word; it reads its
    current key and passes the ``(word, count)`` pair on.

    Words are counted by Spark first (map-side partial counts), so a very
    frequent word reaches its callback as one row, not as all its occurrences.
    """
    from eventide.operators.dataflow import process_keyed
    counts = word_counts(chats(spark, data_dir))
    return process_keyed(counts, ["word"], _count_for_key, "word string, n bigint")


def late_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each window's result is emitted under 5 s allowed lateness.

    With a 1 s delay and 10 s windows, a window fires once when the watermark
    passes its end (if it has on-time rows) and fires again for every late row
    it still accepts; too-late rows change nothing. One row per
    ``(user, window_start)`` with an accepted row: the emissions and the final
    count.
    """
    r = _late_rows(chats(spark, data_dir, dedup=False))
    kept = r.where(F.col("_class") != TOO_LATE)
    g = kept.groupBy("user", "window_start", "window_end").agg(
        F.count_if(F.col("_class") == ON_TIME).alias("_on"),
        F.count_if(F.col("_class") == LATE).alias("n_late"),
        F.count(F.lit(1)).alias("final_count"))
    return g.select("user", "window_start", "window_end",
                    ((F.col("_on") > 0).cast("bigint") + F.col("n_late")).alias("n_emissions"),
                    "final_count")


LATE_WINDOW_UPDATES_SQL = CHAT_ROWS_SQL + f""",
w AS (SELECT *, {_wstart('ts', 10)} AS window_start,
             {_wstart('ts', 10)} + INTERVAL 10 SECOND AS window_end,
             make_timestamp({_WM} - 1000000) AS wm FROM chat),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < window_end + INTERVAL 5 SECOND)
SELECT "user", window_start, window_end,
       CAST(count(*) FILTER (WHERE wm IS NULL OR wm < window_end) > 0 AS BIGINT)
         + count(*) FILTER (WHERE wm >= window_end) AS n_emissions,
       count(*) AS final_count
FROM k GROUP BY 1, 2, 3
"""
