"""Jobs over campaign activity lines (``actId,userId,amount`` socket lines).

A valid line splits on ``,`` into exactly three fields, each a 32-bit integer
once trimmed of spaces. ``seq`` is the arrival order. Running results per
campaign use the ordered scan; count windows number each campaign's lines with
the scan and then group on ``(act_id, window number)``, so every group holds a
handful of lines however large the campaign.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.udfs import expand, register_table_function
from eventide.operators import ranking, windows
from eventide.operators.scan import Scan, ordered_scan
from eventide.plans.behavior import BEHAVIOR_CTES
from eventide.sources.feeds import activity_rejects, activity_rows, read_table


def _raw(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "activity_lines")


def activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid activity lines: ``seq, received_at, act_id, user_id, amount``."""
    return activity_rows(_raw(spark, data_dir))


# Expected-result SQL: common table expressions ending in ``act``, the valid activity lines.
ACTIVITY_CTES = """
asp AS (SELECT seq, received_at, string_split(line, ',') AS p FROM activity_lines),
tr AS (SELECT seq, received_at, len(p) AS n, trim(p[1]) AS a, trim(p[2]) AS u,
              trim(p[3]) AS m FROM asp),
act AS (
  SELECT seq, received_at, TRY_CAST(a AS INTEGER) AS act_id, TRY_CAST(u AS INTEGER) AS user_id,
         TRY_CAST(m AS INTEGER) AS amount
  FROM tr
  WHERE n = 3 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(u, '[+-]?[0-9]+')
    AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) IS NOT NULL
    AND TRY_CAST(u AS INTEGER) IS NOT NULL AND TRY_CAST(m AS INTEGER) IS NOT NULL)
"""
ACTIVITY_ROWS_SQL = "WITH " + ACTIVITY_CTES


# ------------------------------------------------------- running results

def activity_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running amount per campaign; the user field keeps the campaign's first line."""
    s = ordered_scan(activities(spark, data_dir), ["act_id"], ["seq"],
                     [Scan("amount_sum", "sum", "amount"), Scan("_first_user", "first", "user_id")])
    return s.select("seq", "act_id", F.col("_first_user").cast("int").alias("user_id"),
                    "amount_sum")


ACTIVITY_RUNNING_SUM_SQL = ACTIVITY_ROWS_SQL + """
SELECT seq, act_id, first(user_id) OVER w AS user_id, CAST(sum(amount) OVER w AS BIGINT) AS amount_sum
FROM act WINDOW w AS (PARTITION BY act_id ORDER BY seq)
"""


def activity_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum amount per campaign; the user keeps the campaign's first line."""
    s = ordered_scan(activities(spark, data_dir), ["act_id"], ["seq"],
                     [Scan("_max", "max", "amount"), Scan("_first_user", "first", "user_id")])
    return s.select("seq", "act_id", F.col("_first_user").cast("int").alias("user_id"),
                    F.col("_max").cast("int").alias("max_amount"))


ACTIVITY_RUNNING_MAX_SQL = ACTIVITY_ROWS_SQL + """
SELECT seq, act_id, first(user_id) OVER w AS user_id, max(amount) OVER w AS max_amount
FROM act WINDOW w AS (PARTITION BY act_id ORDER BY seq)
"""


def activity_running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, the whole line holding the largest amount so far (earliest on ties)."""
    s = ordered_scan(activities(spark, data_dir), ["act_id"], ["seq"],
                     [Scan("_best", "argmax", "amount", payload=("seq", "user_id"))])
    return s.select("seq", "act_id", F.col("_best_seq").alias("max_seq"),
                    F.col("_best_user_id").cast("int").alias("max_user_id"),
                    F.col("_best").cast("int").alias("max_amount"))


ACTIVITY_RUNNING_MAX_BY_SQL = ACTIVITY_ROWS_SQL + """,
r AS (SELECT seq, act_id, max({'a': amount, 's': -seq, 'seq': seq, 'u': user_id}) OVER
             (PARTITION BY act_id ORDER BY seq) AS b FROM act)
SELECT seq, act_id, b.seq AS max_seq, b.u AS max_user_id, b.a AS max_amount FROM r
"""


def activity_running_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, the whole line holding the smallest amount so far (earliest on ties)."""
    s = ordered_scan(activities(spark, data_dir), ["act_id"], ["seq"],
                     [Scan("_best", "argmin", "amount", payload=("seq", "user_id"))])
    return s.select("seq", "act_id", F.col("_best_seq").alias("min_seq"),
                    F.col("_best_user_id").cast("int").alias("min_user_id"),
                    F.col("_best").cast("int").alias("min_amount"))


ACTIVITY_RUNNING_MIN_BY_SQL = ACTIVITY_ROWS_SQL + """,
r AS (SELECT seq, act_id, min({'a': amount, 'seq': seq, 'u': user_id}) OVER
             (PARTITION BY act_id ORDER BY seq) AS b FROM act)
SELECT seq, act_id, b.seq AS min_seq, b.u AS min_user_id, b.a AS min_amount FROM r
"""


def activity_totals(lines: DataFrame) -> DataFrame:
    """Per line, the campaign's running line count and running amount."""
    s = ordered_scan(lines, ["act_id"], ["seq"],
                     [Scan("user_cnt", "count"), Scan("amount_cnt", "sum", "amount")])
    return s.select("seq", "act_id", "user_cnt", "amount_cnt")


def activity_totals_job(spark: SparkSession, data_dir: str, url: str | None = None,
                        table: str = "ACTIVITY_TOTALS", batch_size: int = 1000) -> DataFrame:
    """Parse the lines, append the running totals to a database table in batches,
    count the lines skipped, and read the table back.

    Without ``url`` the table lives in an in-memory Derby database inside this
    process, which only suits a single-process session.
    """
    from eventide.sources import jdbc
    raw = _raw(spark, data_dir)
    skipped = activity_rejects(raw).count()
    url = url or jdbc.process_local_url("activity")
    jdbc.append(activity_totals(activity_rows(raw)), url, table, batch_size=batch_size)
    out = jdbc.read(spark, url, table)
    spark.conf.set("eventide.activity_totals.skipped_lines", str(skipped))
    return out.select(F.col("SEQ").alias("seq"), F.col("ACT_ID").alias("act_id"),
                      F.col("USER_CNT").alias("user_cnt"), F.col("AMOUNT_CNT").alias("amount_cnt"))


ACTIVITY_TOTALS_JOB_SQL = ACTIVITY_ROWS_SQL + """
SELECT seq, act_id, count(*) OVER w AS user_cnt, CAST(sum(amount) OVER w AS BIGINT) AS amount_cnt
FROM act WINDOW w AS (PARTITION BY act_id ORDER BY seq)
"""


# ---------------------------------------------------------- count windows

def _numbered(spark, data_dir, keys=("act_id",)) -> DataFrame:
    return ordered_scan(activities(spark, data_dir), list(keys), ["seq"], [Scan("rn", "count")])


def activity_count_tumble(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Per campaign, one result per ``size`` lines in arrival order; an incomplete
    tail emits nothing."""
    n = _numbered(spark, data_dir).withColumn(
        "window_no", F.floor((F.col("rn") - 1) / size).cast("bigint") + 1)
    g = n.groupBy("act_id", "window_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"), F.sum("amount").alias("amount_sum"))
    return g.where(F.col("_n") == size).drop("_n")


ACTIVITY_COUNT_TUMBLE_SQL = ACTIVITY_ROWS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY act_id ORDER BY seq) AS rn FROM act)
SELECT act_id, (rn - 1) // 3 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(amount) AS BIGINT) AS amount_sum
FROM n GROUP BY 1, 2 HAVING count(*) = 3
"""


def activity_count_slide(spark: SparkSession, data_dir: str, size: int = 5,
                         slide: int = 2) -> DataFrame:
    """Per campaign, on every ``slide``-th line, the last ``size`` lines at most."""
    n = _numbered(spark, data_dir)
    ends = F.filter(F.sequence(F.col("rn"), F.col("rn") + size - 1), lambda e: e % slide == 0)
    x = n.withColumn("_end", F.explode(ends))
    g = x.groupBy("act_id", F.col("_end").alias("rn")).agg(
        F.max("rn").alias("_last"), F.count(F.lit(1)).alias("n_lines"),
        F.sum("amount").alias("amount_sum"))
    return g.where(F.col("_last") == F.col("rn")).select("act_id", "rn", "n_lines", "amount_sum")


ACTIVITY_COUNT_SLIDE_SQL = ACTIVITY_ROWS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY act_id ORDER BY seq) AS rn FROM act)
SELECT a.act_id, a.rn, count(*) AS n_lines, CAST(sum(b.amount) AS BIGINT) AS amount_sum
FROM n a JOIN n b ON a.act_id = b.act_id AND b.rn BETWEEN a.rn - 4 AND a.rn
WHERE a.rn % 2 = 0 GROUP BY 1, 2
"""


def activity_count_window_all(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """All campaigns together: one result per ``size`` lines; an incomplete tail emits nothing.

    The global line number comes from an unkeyed ordered scan, so no task holds
    the whole stream.
    """
    n = _numbered(spark, data_dir, keys=()).withColumn(
        "window_no", F.floor((F.col("rn") - 1) / size).cast("bigint") + 1)
    g = n.groupBy("window_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"), F.sum("amount").alias("amount_sum"))
    return g.where(F.col("_n") == size).drop("_n")


ACTIVITY_COUNT_WINDOW_ALL_SQL = ACTIVITY_ROWS_SQL + """,
n AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM act)
SELECT (rn - 1) // 3 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(amount) AS BIGINT) AS amount_sum
FROM n GROUP BY 1 HAVING count(*) = 3
"""


def activity_count_trigger(spark: SparkSession, data_dir: str, every: int = 5,
                           keep: int = 5) -> DataFrame:
    """An endless window per campaign that fires every ``every`` lines after being
    trimmed to its last ``keep`` lines: user ids joined with ``__`` and the amount summed."""
    n = _numbered(spark, data_dir)
    ends = F.filter(F.sequence(F.col("rn"), F.col("rn") + keep - 1), lambda e: e % every == 0)
    x = n.withColumn("_end", F.explode(ends))
    item = F.struct("rn", F.col("user_id").cast("string").alias("u"))
    g = x.groupBy("act_id", F.col("_end").alias("rn")).agg(
        F.max("rn").alias("_last"),
        F.array_join(F.transform(F.sort_array(F.collect_list(item)), lambda i: i["u"]), "__")
        .alias("users"),
        F.sum("amount").alias("amount_sum"))
    return g.where(F.col("_last") == F.col("rn")).select("act_id", "rn", "users", "amount_sum")


ACTIVITY_COUNT_TRIGGER_SQL = ACTIVITY_ROWS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY act_id ORDER BY seq) AS rn FROM act)
SELECT a.act_id, a.rn, string_agg(CAST(b.user_id AS VARCHAR), '__' ORDER BY b.rn) AS users,
       CAST(sum(b.amount) AS BIGINT) AS amount_sum
FROM n a JOIN n b ON a.act_id = b.act_id AND b.rn BETWEEN a.rn - 4 AND a.rn
WHERE a.rn % 5 = 0 GROUP BY 1, 2
"""


def activity_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and 10 s arrival window: user ids joined with ``__`` in arrival
    order and the amount summed."""
    a = windows.tumble(activities(spark, data_dir), "received_at", 10)
    item = F.struct("seq", F.col("user_id").cast("string").alias("u"))
    return (a.groupBy("act_id", "window_start", "window_end")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(item)), lambda i: i["u"]),
                              "__").alias("users"),
                 F.sum("amount").alias("amount_sum")))


ACTIVITY_WINDOW_REDUCE_SQL = ACTIVITY_ROWS_SQL + """
SELECT act_id, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 10000000)
         AS window_start,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 10000000 + 10000000)
         AS window_end,
       string_agg(CAST(user_id AS VARCHAR), '__' ORDER BY seq) AS users,
       CAST(sum(amount) AS BIGINT) AS amount_sum
FROM act GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- reports

def campaign_daily_report(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Per campaign and UTC day: lines, amount and the users with the largest amounts.

    Amounts are first summed per ``(campaign, day, user)``; the day totals and
    the top users both come from those partial sums.
    """
    a = activities(spark, data_dir).withColumn("day", F.to_date("received_at"))
    per_user = a.groupBy("act_id", "day", "user_id").agg(
        F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_c"))
    totals = per_user.groupBy("act_id", "day").agg(
        F.sum("_c").alias("n_lines"), F.sum("_s").alias("amount_sum"))
    best = ranking.top_n(per_user, ["act_id", "day"],
                         [F.col("_s").desc(), F.col("user_id").asc()], top, "_r")
    tops = best.groupBy("act_id", "day").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "user_id"))),
                    lambda x: x["user_id"]).alias("top_users"))
    return totals.join(tops, ["act_id", "day"]).select(
        "act_id", "day", F.col("n_lines").cast("bigint"), F.col("amount_sum").cast("bigint"),
        "top_users")


CAMPAIGN_DAILY_REPORT_SQL = ACTIVITY_ROWS_SQL + """,
d AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM act),
u AS (SELECT act_id, day, user_id, CAST(sum(amount) AS BIGINT) AS s, count(*) AS c FROM d GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY act_id, day ORDER BY s DESC, user_id) AS rn
      FROM u)
SELECT act_id, day, sum(c)::BIGINT AS n_lines, sum(s)::BIGINT AS amount_sum,
       list(user_id ORDER BY rn) FILTER (WHERE rn <= 3) AS top_users
FROM r GROUP BY 1, 2
"""


def iterate_countdown(spark: SparkSession, data_dir: str, step: int = 10,
                      limit: int = 10) -> DataFrame:
    """Subtract ``step`` until the value is ``limit`` or less (at least once).

    The feedback loop has a closed form: the number of steps is
    ``max(1, ceil((amount - limit) / step))``, so no row ever loops. A remainder
    below the smallest 32-bit integer is null.
    """
    a = activities(spark, data_dir)
    amount = F.col("amount").cast("bigint")
    steps = F.greatest(F.lit(1).cast("bigint"), F.ceil((amount - limit) / F.lit(step)))
    return a.select("seq", "amount",
                    (amount - steps * step).try_cast("int").alias("remainder"),
                    steps.cast("int").alias("steps"))


ITERATE_COUNTDOWN_SQL = ACTIVITY_ROWS_SQL + """
SELECT seq, amount, (amount - 10 * greatest(1, ceil((amount - 10) / 10.0)))::INTEGER AS remainder,
       greatest(1, ceil((amount - 10) / 10.0))::INTEGER AS steps
FROM act
"""


# --------------------------------------------------------------- patterns

def pattern_big_campaign_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single stage with two conditions: lines of campaign 100 with an amount above 300."""
    a = activities(spark, data_dir)
    return a.where((F.col("act_id") == 100) & (F.col("amount") > 300)).select(
        "seq", "user_id", "amount")


PATTERN_BIG_CAMPAIGN_LINES_SQL = ACTIVITY_ROWS_SQL + """
SELECT seq, user_id, amount FROM act WHERE act_id = 100 AND amount > 300
"""


def pattern_mean_condition(spark: SparkSession, data_dir: str, floor: int = 100,
                           mean_above: int = 300) -> DataFrame:
    """Per user: two consecutive lines of at least ``floor`` whose amounts average
    above ``mean_above``, then the user's very next line."""
    a = activities(spark, data_dir)
    start = F.col("amount") >= floor
    a = a.withColumns({"_st_amt": F.when(start, F.col("amount")),
                       "_st_seq": F.when(start, F.col("seq"))})
    s = ordered_scan(a, ["user_id"], ["seq"],
                     [Scan("_pa", "last_nonnull_excl", "_st_amt"),
                      Scan("_ps", "last_nonnull_excl", "_st_seq"),
                      Scan("_nx", "next", "seq")])
    hit = start & F.col("_pa").isNotNull() & F.col("_nx").isNotNull() & (
        F.col("_pa") + F.col("amount") > 2 * mean_above)
    return s.where(hit).select("user_id", F.col("_ps").alias("seq_a"), F.col("seq").alias("seq_b"),
                               F.col("_nx").alias("seq_c"))


PATTERN_MEAN_CONDITION_SQL = ACTIVITY_ROWS_SQL + """,
n AS (SELECT *, lead(seq) OVER (PARTITION BY user_id ORDER BY seq) AS seq_c FROM act),
s AS (SELECT *, lag(amount) OVER w AS pa, lag(seq) OVER w AS ps FROM n WHERE amount >= 100
      WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, ps AS seq_a, seq AS seq_b, seq_c FROM s
WHERE pa IS NOT NULL AND seq_c IS NOT NULL AND pa + amount > 600
"""


def generate_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A generated table with one row per activity line: a sequence, a random
    integer in [1, 1000], a 10-letter random string and the run's timestamp.

    Random values are hashes of ``(f_sequence, seed)``, so retries and reruns
    with the same seed agree.
    """
    from eventide.sources.generate import generated_rows
    n = _raw(spark, data_dir).count()
    return generated_rows(spark, n, seed)


def connect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two differently typed streams mapped, each by its own rule, into one alert stream."""
    from eventide.operators.dataflow import connect_map
    from eventide.sources.feeds import behavior_rows
    a = activities(spark, data_dir)
    b = behavior_rows(read_table(spark, data_dir, "behavior_feed"))
    return connect_map(
        a, lambda d: d.select(F.lit("activity").alias("source"),
                              F.lit(None).cast("int").alias("topic_partition"),
                              F.col("seq").alias("ref"), (F.col("amount") > 400).alias("alert")),
        b, lambda d: d.select(F.lit("behavior").alias("source"), "topic_partition",
                              F.col("record_offset").alias("ref"),
                              (F.col("behavior") == "refund").alias("alert")))


CONNECT_ALERTS_SQL = "WITH " + ACTIVITY_CTES + ", " + BEHAVIOR_CTES + """
SELECT 'activity' AS source, CAST(NULL AS INTEGER) AS topic_partition, seq AS ref,
       amount > 400 AS alert FROM act
UNION ALL
SELECT 'behavior', topic_partition, record_offset, behavior = 'refund' FROM beh
"""


def sql_view_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign totals written in SQL over a temporary view of the parsed lines.

    The parsed lines are registered as the view ``activity``; SQL and DataFrame
    code mix freely and Catalyst plans them as one query.
    """
    activities(spark, data_dir).createOrReplaceTempView("activity")
    return spark.sql("""
        SELECT act_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_users,
               CAST(sum(amount) AS BIGINT) AS amount_sum, max(amount) AS max_amount
        FROM activity GROUP BY act_id""")


SQL_VIEW_CAMPAIGN_TOTALS_SQL = ACTIVITY_ROWS_SQL + """
SELECT act_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_users,
       CAST(sum(amount) AS BIGINT) AS amount_sum, max(amount) AS max_amount
FROM act GROUP BY act_id
"""


# ---------------------------------------------------- lines in several forms

_WHOLE = re.compile(r"-?[0-9]+", re.ASCII)
_LABELS = ("actId:", "userId:", "amount:")


def recovered(line: str) -> tuple | None:
    """Read ``1,2,3`` or ``actId:1,userId:2,amount:3``: ``(form, act_id, user_id, amount)``, or None.

    Spaces around the parts don't matter; values are 64-bit integers.
    """
    parts = [p.strip(" ") for p in line.split(",")] if line is not None else []
    if len(parts) != 3:
        return None
    form = "plain"
    if all(p.startswith(label) for p, label in zip(parts, _LABELS)):
        form, parts = "labelled", [p[len(label):] for p, label in zip(parts, _LABELS)]
    if not all(_WHOLE.fullmatch(p) for p in parts):
        return None
    values = [int(p) if len(p.lstrip("-0")) < 20 else 2 ** 64 for p in parts]
    return (form, *values) if all(-2 ** 63 <= v < 2 ** 63 for v in values) else None


def activity_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover campaign records from lines in several forms, keeping lines that cannot be read.

    The reader is plain Python, registered as a table function and called through a lateral join.
    """
    register_table_function(spark, "recovered_activity", recovered, "form string, act_id bigint, user_id bigint, amount bigint")
    return expand(_raw(spark, data_dir).select("seq", "line"), "recovered_activity", "line", keep_all=True).drop("line")


ACTIVITY_RECOVERY_JOB_SQL = r"""
WITH p AS (SELECT seq, string_split(line, ',') AS p FROM activity_lines),
t AS (SELECT seq, len(p) AS n, trim(p[1]) AS a, trim(p[2]) AS u, trim(p[3]) AS m FROM p),
l AS (SELECT *, starts_with(a, 'actId:') AND starts_with(u, 'userId:') AND starts_with(m, 'amount:') AS lab FROM t),
v AS (SELECT seq, n, lab, CASE WHEN lab THEN a[7:] ELSE a END AS a, CASE WHEN lab THEN u[8:] ELSE u END AS u,
             CASE WHEN lab THEN m[8:] ELSE m END AS m FROM l),
ok AS (SELECT *, n = 3 AND regexp_full_match(a, '-?[0-9]+') AND regexp_full_match(u, '-?[0-9]+') AND regexp_full_match(m, '-?[0-9]+')
         AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(m AS BIGINT) IS NOT NULL AS ok FROM v)
SELECT seq, CASE WHEN ok THEN CASE WHEN lab THEN 'labelled' ELSE 'plain' END END AS form,
       CASE WHEN ok THEN TRY_CAST(a AS BIGINT) END AS act_id, CASE WHEN ok THEN TRY_CAST(u AS BIGINT) END AS user_id,
       CASE WHEN ok THEN TRY_CAST(m AS BIGINT) END AS amount
FROM ok
"""
