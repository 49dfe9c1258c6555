"""Jobs over goods price events, goods descriptions and goods categories.

Tables: ``goods_prices (gid, type, price, ts)``, ``goods_info (gid, info, ts)``
and ``goods_types (type, tname, ts)``. Every job takes ``(spark, data_dir)`` and
returns a DataFrame; each ``*_SQL`` constant states the same result in DuckDB
SQL over views named after the tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import joins, ranking, windows
from eventide.operators.frames import range_totals
from eventide.operators.scan import Scan, ordered_scan
from eventide.operators.sessions import assign_sessions
from eventide.sources.feeds import read_table



def _wstart(col: str, seconds: int) -> str:
    step = seconds * 1_000_000
    return f"make_timestamp(epoch_us({col}) - epoch_us({col}) % {step})"


def _prices(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "goods_prices")


def _infos(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "goods_info")


def _types(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "goods_types")


# --------------------------------------------------------------- top-k jobs

def top_types_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total price per goods type in 5 s windows, then the three best types per window.

    Rows with a null type form their own group; a group whose prices are all
    null has a null total and ranks last. Ties go to the smaller type.
    """
    g = (windows.tumble(_prices(spark, data_dir).select("type", "price", "ts"), "ts", 5)
         .groupBy("window_start", "window_end", "type")
         .agg(F.sum("price").alias("total")))
    top = ranking.top_n(g, ["window_start"],
                        [F.col("total").desc_nulls_last(), F.col("type").asc_nulls_last()], 3)
    return top.select("window_start", "window_end", "type", "total", "rn")


TOP_TYPES_PER_WINDOW_SQL = f"""
WITH g AS (
  SELECT {_wstart('ts', 5)} AS window_start, type, CAST(sum(price) AS BIGINT) AS total
  FROM goods_prices GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, type, total,
       CAST(row_number() OVER (PARTITION BY window_start
            ORDER BY total DESC NULLS LAST, type ASC NULLS LAST) AS INTEGER) AS rn
FROM g QUALIFY rn <= 3
"""


def top_category_names_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories by name in each 5 s window.

    Each category takes the name of its latest row (the newest rename).
    """
    names = (_types(spark, data_dir).groupBy("type")
             .agg(F.max_by("tname", "ts").alias("tname")))
    p = _prices(spark, data_dir).where(F.col("price").isNotNull()).select("type", "price", "ts")
    g = (windows.tumble(p.join(names.select("type"), "type", "left_semi"), "ts", 5)
         .groupBy("window_start", "window_end", "type").agg(F.sum("price").alias("total")))
    top = ranking.top_n(g, ["window_start"], [F.col("total").desc(), F.col("type").asc()], 3)
    return (top.join(names, "type", "left")
            .select("window_start", "window_end", "rn", "type", "tname", "total"))


TOP_CATEGORY_NAMES_PER_WINDOW_SQL = f"""
WITH names AS (SELECT type, max({{'ts': ts, 'n': tname}}).n AS tname FROM goods_types GROUP BY type),
g AS (
  SELECT {_wstart('p.ts', 5)} AS window_start, p.type, CAST(sum(p.price) AS BIGINT) AS total
  FROM goods_prices p WHERE p.price IS NOT NULL AND p.type IN (SELECT type FROM names)
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, type)
                     AS INTEGER) AS rn FROM g QUALIFY rn <= 3)
SELECT r.window_start, r.window_start + INTERVAL 5 SECOND AS window_end, r.rn, r.type,
       n.tname, r.total
FROM r JOIN names n USING (type)
"""


def window_top3_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-priced events of each 5 s window."""
    p = windows.tumble(_prices(spark, data_dir).where(F.col("price").isNotNull()), "ts", 5)
    top = ranking.top_n(p, ["window_start"],
                        [F.col("price").desc(), F.col("ts").asc(), F.col("gid").asc(),
                         F.col("type").asc_nulls_last()], 3)
    return top.select("window_start", "window_end", "rn", "gid", "type", "price",
                      F.col("ts"))


WINDOW_TOP3_ROWS_SQL = f"""
SELECT {_wstart('ts', 5)} AS window_start,
       {_wstart('ts', 5)} + INTERVAL 5 SECOND AS window_end,
       CAST(row_number() OVER (PARTITION BY {_wstart('ts', 5)}
            ORDER BY price DESC, ts, gid, type NULLS LAST) AS INTEGER) AS rn,
       gid, type, price, make_timestamp(epoch_us(ts)) AS ts
FROM goods_prices WHERE price IS NOT NULL QUALIFY rn <= 3
"""


def top3_prices_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-priced events of each goods type (null type is one group)."""
    p = _prices(spark, data_dir).where(F.col("price").isNotNull())
    top = ranking.top_n(p, ["type"], [F.col("price").desc(), F.col("ts").asc(),
                                      F.col("gid").asc()], 3)
    return top.select("type", "rn", "gid", "price", "ts")


TOP3_PRICES_PER_TYPE_SQL = """
SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY price DESC, ts, gid)
                  AS INTEGER) AS rn, gid, price, make_timestamp(epoch_us(ts)) AS ts
FROM goods_prices WHERE price IS NOT NULL QUALIFY rn <= 3
"""


# ---------------------------------------------------------- window totals

def goods_tumble_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price total and row count per goods in 5 s tumbling windows."""
    p = windows.tumble(_prices(spark, data_dir).select("gid", "price", "ts"), "ts", 5)
    return (p.groupBy("gid", "window_start", "window_end")
            .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_rows")))


GOODS_TUMBLE_TOTALS_SQL = f"""
SELECT gid, {_wstart('ts', 5)} AS window_start,
       {_wstart('ts', 5)} + INTERVAL 5 SECOND AS window_end,
       CAST(sum(price) AS BIGINT) AS total, count(*) AS n_rows
FROM goods_prices GROUP BY 1, 2, 3
"""


def goods_hop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price total and row count per goods in 10 s windows sliding by 5 s."""
    p = windows.hop(_prices(spark, data_dir).select("gid", "price", "ts"), "ts", 10, 5)
    return (p.groupBy("gid", "window_start", "window_end")
            .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_rows")))


GOODS_HOP_TOTALS_SQL = f"""
WITH w AS (
  SELECT gid, price, {_wstart('ts', 5)} AS s0 FROM goods_prices),
x AS (
  SELECT gid, price, s0 AS window_start FROM w
  UNION ALL SELECT gid, price, s0 - INTERVAL 5 SECOND FROM w)
SELECT gid, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       CAST(sum(price) AS BIGINT) AS total, count(*) AS n_rows
FROM x GROUP BY 1, 2, 3
"""


def goods_cumulate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price totals per goods in cumulative windows growing by 5 s up to 30 s."""
    p = windows.cumulate(_prices(spark, data_dir).select("gid", "price", "ts"), "ts", 5, 30)
    return (p.groupBy("gid", "window_start", "window_end")
            .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_rows")))


GOODS_CUMULATE_TOTALS_SQL = f"""
WITH w AS (
  SELECT gid, price, epoch_us(ts) AS us,
         epoch_us(ts) - epoch_us(ts) % 30000000 AS p FROM goods_prices),
x AS (
  SELECT gid, price, p, p + k * 5000000 AS e
  FROM w, range(1, 7) t(k) WHERE p + k * 5000000 > us)
SELECT gid, make_timestamp(p) AS window_start, make_timestamp(e) AS window_end,
       CAST(sum(price) AS BIGINT) AS total, count(*) AS n_rows
FROM x GROUP BY 1, 2, 3
"""


def goods_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the 10 s windows sliding by 5 s to each price event, without aggregating."""
    p = windows.hop(_prices(spark, data_dir), "ts", 10, 5)
    return p.select("gid", "type", "price", "ts", "window_start", "window_end",
                    windows.window_time(F.col("window_end")).alias("window_time"))


GOODS_WINDOW_ASSIGN_SQL = f"""
WITH w AS (SELECT gid, type, price, ts, {_wstart('ts', 5)} AS s0 FROM goods_prices),
x AS (SELECT gid, type, price, ts, s0 AS window_start FROM w
      UNION ALL SELECT gid, type, price, ts, s0 - INTERVAL 5 SECOND FROM w)
SELECT gid, type, price, make_timestamp(epoch_us(ts)) AS ts, window_start,
       window_start + INTERVAL 10 SECOND AS window_end,
       window_start + INTERVAL 10 SECOND - INTERVAL 1 MILLISECOND AS window_time
FROM x
"""


def goods_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and 10 s window: price sum, price count and mean (0.0 without prices)."""
    p = windows.tumble(_prices(spark, data_dir).select("type", "price", "ts"), "ts", 10)
    g = p.groupBy("type", "window_start", "window_end").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total"),
        F.count("price").alias("n_prices"))
    return g.withColumn("mean", F.when(F.col("n_prices") == 0, F.lit(0.0))
                        .otherwise(F.col("total") / F.col("n_prices")))


GOODS_WINDOW_MEAN_SQL = f"""
SELECT type, {_wstart('ts', 10)} AS window_start,
       {_wstart('ts', 10)} + INTERVAL 10 SECOND AS window_end,
       coalesce(sum(price), 0)::BIGINT AS total, count(price) AS n_prices,
       CASE WHEN count(price) = 0 THEN 0.0 ELSE sum(price) / count(price) END::DOUBLE AS mean
FROM goods_prices GROUP BY 1, 2, 3
"""


# ------------------------------------------------------------ over windows

def goods_over_rows_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, the mean price of each event and the two before it in time.

    The two previous prices come from an ordered scan, so a hot type is spread
    over many tasks instead of one window partition.
    """
    p = _prices(spark, data_dir).where(F.col("price").isNotNull()).select(
        "gid", "type", "price", "ts")
    s = ordered_scan(p, ["type"], ["ts", "gid", "price"],
                     [Scan("_l1", "lag", "price", k=1), Scan("_l2", "lag", "price", k=2)])
    vals = [F.col("price"), F.col("_l1"), F.col("_l2")]
    total = sum((F.coalesce(v, F.lit(0)) for v in vals), F.lit(0))
    cnt = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals), F.lit(0))
    return s.select("gid", "type", "price", "ts", (total / cnt).alias("avg_price"))


GOODS_OVER_ROWS_AVG_SQL = """
SELECT gid, type, price, make_timestamp(epoch_us(ts)) AS ts,
       avg(price) OVER (PARTITION BY type ORDER BY ts, gid, price
                        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS avg_price
FROM goods_prices WHERE price IS NOT NULL
"""


def goods_over_range_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, the mean price over events in the 10 s up to each event (peers included)."""
    p = _prices(spark, data_dir).where(F.col("price").isNotNull()).select(
        "gid", "type", "price", "ts")
    frame = range_totals(p, "type", "ts", "price", 10_000_000)
    return (p.join(frame, [p["type"].eqNullSafe(frame["type"]), p["ts"] == frame["ts"]])
            .select(p["gid"], p["type"], p["price"], p["ts"], (frame["total"] / frame["n"]).alias("avg_price")))


GOODS_OVER_RANGE_AVG_SQL = """
SELECT gid, type, price, make_timestamp(epoch_us(ts)) AS ts,
       avg(price) OVER (PARTITION BY type ORDER BY ts
                        RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND CURRENT ROW)::DOUBLE
         AS avg_price
FROM goods_prices WHERE price IS NOT NULL
"""


# ------------------------------------------------------------ type joins

_JOIN_COLS = ["gid", "type", "price", "ts", "tname", "type_ts"]


def _type_join(spark, data_dir, how: str) -> DataFrame:
    """Price events joined to the category table; a hot
    goods type never meets in one shuffle task."""
    p = _prices(spark, data_dir)
    t = _types(spark, data_dir).select(F.col("type").alias("t_type"), "tname",
                                       F.col("ts").alias("type_ts"))
    j = joins.join_dimension(p, t, "type", "t_type", how)
    type_col = F.coalesce(F.col("type"), F.col("t_type")) if how in ("right", "full") \
        else F.col("type")
    return j.select("gid", type_col.alias("type"), "price", "ts", "tname", "type_ts")


def goods_type_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price events joined to their category; a renamed type matches once per row."""
    return _type_join(spark, data_dir, "inner")


def goods_type_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price events joined to their category, keeping events without one."""
    return _type_join(spark, data_dir, "left")


def goods_type_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories joined to their price events, keeping categories without events."""
    return _type_join(spark, data_dir, "right")


def goods_type_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of price events and categories on type."""
    return _type_join(spark, data_dir, "full")


def _type_join_sql(kind: str) -> str:
    type_col = "coalesce(p.type, t.type)" if kind in ("RIGHT", "FULL OUTER") else "p.type"
    return f"""
SELECT p.gid, {type_col} AS type, p.price, make_timestamp(epoch_us(p.ts)) AS ts,
       t.tname, make_timestamp(epoch_us(t.ts)) AS type_ts
FROM goods_prices p {kind} JOIN goods_types t ON p.type = t.type
"""


GOODS_TYPE_JOIN_INNER_SQL = _type_join_sql("INNER")
GOODS_TYPE_JOIN_LEFT_SQL = _type_join_sql("LEFT")
GOODS_TYPE_JOIN_RIGHT_SQL = _type_join_sql("RIGHT")
GOODS_TYPE_JOIN_FULL_SQL = _type_join_sql("FULL OUTER")


# ---------------------------------------------------- time-bounded joins

def _pi(spark, data_dir):
    p = _prices(spark, data_dir).select("gid", "price", F.col("ts").alias("price_ts"))
    i = _infos(spark, data_dir).select(F.col("gid").alias("i_gid"), "info",
                                       F.col("ts").alias("info_ts"))
    return p, i


def goods_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price event with the description events of the same goods within 3 s."""
    p, i = _pi(spark, data_dir)
    i = i.withColumnRenamed("i_gid", "gid")
    j = joins.interval_join(p, i, ["gid"], "price_ts", "info_ts", -3, 3)
    return j.select(p["gid"], "price", "price_ts", "info", "info_ts")


GOODS_INTERVAL_JOIN_SQL = """
SELECT p.gid, p.price, make_timestamp(epoch_us(p.ts)) AS price_ts, i.info,
       make_timestamp(epoch_us(i.ts)) AS info_ts
FROM goods_prices p JOIN goods_info i ON p.gid = i.gid
 AND i.ts BETWEEN p.ts - INTERVAL 3 SECOND AND p.ts + INTERVAL 3 SECOND
"""


def goods_window_join_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and description events of the same goods in the same 10 s window."""
    p, i = _pi(spark, data_dir)
    i = i.withColumnRenamed("i_gid", "gid")
    j = joins.window_join(p, i, ["gid"], "price_ts", "info_ts", 10)
    return j.select(p["gid"], "price", "price_ts", "info", "info_ts", "window_start",
                    "window_end")


GOODS_WINDOW_JOIN_TUMBLE_SQL = f"""
SELECT p.gid, p.price, make_timestamp(epoch_us(p.ts)) AS price_ts, i.info,
       make_timestamp(epoch_us(i.ts)) AS info_ts, {_wstart('p.ts', 10)} AS window_start,
       {_wstart('p.ts', 10)} + INTERVAL 10 SECOND AS window_end
FROM goods_prices p JOIN goods_info i ON p.gid = i.gid
 AND epoch_us(p.ts) // 10000000 = epoch_us(i.ts) // 10000000
"""


def goods_window_join_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and description events of the same goods sharing a 10 s window sliding by 5 s."""
    p, i = _pi(spark, data_dir)
    i = i.withColumnRenamed("i_gid", "gid")
    j = joins.window_join(p, i, ["gid"], "price_ts", "info_ts", 10, 5)
    return j.select(p["gid"], "price", "price_ts", "info", "info_ts", "window_start",
                    "window_end")


GOODS_WINDOW_JOIN_HOP_SQL = f"""
WITH p AS (SELECT gid, price, ts, {_wstart('ts', 5)} AS s0 FROM goods_prices),
pw AS (SELECT gid, price, ts, s0 AS ws FROM p
       UNION ALL SELECT gid, price, ts, s0 - INTERVAL 5 SECOND FROM p),
i AS (SELECT gid, info, ts, {_wstart('ts', 5)} AS s0 FROM goods_info),
iw AS (SELECT gid, info, ts, s0 AS ws FROM i
       UNION ALL SELECT gid, info, ts, s0 - INTERVAL 5 SECOND FROM i)
SELECT pw.gid, pw.price, make_timestamp(epoch_us(pw.ts)) AS price_ts, iw.info,
       make_timestamp(epoch_us(iw.ts)) AS info_ts, pw.ws AS window_start,
       pw.ws + INTERVAL 10 SECOND AS window_end
FROM pw JOIN iw ON pw.gid = iw.gid AND pw.ws = iw.ws
"""


def goods_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and description events of the same goods inside one 5 s gap session.

    Both inputs go through one ordered scan as a single time line, which gives every row
    its session; the pairs are an equi-join on ``(gid, session_start)``. A session with a pair
    shows all its rows in the pairs, so its end is the latest time among them.
    """
    price, info = F.struct("price"), F.struct("info")
    p = _prices(spark, data_dir).select("gid", "ts", price.alias("p"))
    i = _infos(spark, data_dir).select("gid", "ts", info.alias("i"))
    rows = assign_sessions(p.unionByName(i, allowMissingColumns=True), ["gid"], "ts", 5)
    prices = rows.where("p IS NOT NULL").select("gid", "session_start", "p.price", F.col("ts").alias("price_ts"))
    infos = rows.where("i IS NOT NULL").select("gid", "session_start", "i.info", F.col("ts").alias("info_ts"))
    latest = F.max(F.greatest("price_ts", "info_ts")).over(Window.partitionBy("gid", "session_start"))
    return prices.join(infos, ["gid", "session_start"]).select(
        "gid", "price", "price_ts", "info", "info_ts", "session_start", (latest + F.expr("INTERVAL 5 SECONDS")).alias("session_end"))


GOODS_SESSION_JOIN_SQL = """
WITH tl AS (SELECT gid, ts FROM goods_prices UNION SELECT gid, ts FROM goods_info),
f AS (SELECT gid, ts, CASE WHEN lag(ts) OVER (PARTITION BY gid ORDER BY ts) IS NULL
          OR ts - lag(ts) OVER (PARTITION BY gid ORDER BY ts) > INTERVAL 5 SECOND
          THEN 1 ELSE 0 END AS new FROM tl),
s AS (SELECT gid, ts, sum(new) OVER (PARTITION BY gid ORDER BY ts) AS sid FROM f),
b AS (SELECT gid, sid, min(ts) AS s0, max(ts) + INTERVAL 5 SECOND AS s1 FROM s GROUP BY 1, 2),
m AS (SELECT s.gid, s.ts, b.s0, b.s1 FROM s JOIN b USING (gid, sid))
SELECT p.gid, p.price, make_timestamp(epoch_us(p.ts)) AS price_ts, i.info,
       make_timestamp(epoch_us(i.ts)) AS info_ts,
       make_timestamp(epoch_us(mp.s0)) AS session_start,
       make_timestamp(epoch_us(mp.s1)) AS session_end
FROM goods_prices p JOIN m mp ON p.gid = mp.gid AND p.ts = mp.ts
JOIN goods_info i ON i.gid = p.gid
JOIN m mi ON i.gid = mi.gid AND i.ts = mi.ts AND mi.s0 = mp.s0
"""


def goods_cogroup_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each goods and 5 s window, both sides together: counts and sorted prices."""
    p = (_prices(spark, data_dir).select("gid", "ts", "price", F.lit(1).alias("_pr")))
    i = (_infos(spark, data_dir).select("gid", "ts", F.lit(None).cast("int").alias("price"),
                                        F.lit(0).alias("_pr")))
    u = windows.tumble(p.unionByName(i), "ts", 5)
    return (u.groupBy("gid", "window_start", "window_end")
            .agg(F.sum("_pr").cast("bigint").alias("n_prices"),
                 F.sum(1 - F.col("_pr")).cast("bigint").alias("n_infos"),
                 F.sort_array(F.collect_list("price")).alias("prices")))


GOODS_COGROUP_WINDOW_SQL = f"""
WITH u AS (SELECT gid, ts, price, 1 AS pr FROM goods_prices
           UNION ALL SELECT gid, ts, NULL, 0 FROM goods_info)
SELECT gid, {_wstart('ts', 5)} AS window_start,
       {_wstart('ts', 5)} + INTERVAL 5 SECOND AS window_end,
       sum(pr)::BIGINT AS n_prices, sum(1 - pr)::BIGINT AS n_infos,
       coalesce(list_sort(list(price) FILTER (WHERE price IS NOT NULL)), []) AS prices
FROM u GROUP BY 1, 2, 3
"""


# ------------------------------------------------------- prices over time

def goods_lowest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price event, the whole event that holds the lowest price of the same goods so far.

    Events are in the order of ``ts``, ``price`` and ``type``, nulls last; the
    earliest event wins a tie.
    """
    last = F.lit((1 << 63) - 1)
    p = _prices(spark, data_dir).select("gid", "type", "price", "ts").withColumns({
        "_o_ts": F.coalesce(F.unix_micros("ts"), last),
        "_o_price": F.coalesce(F.col("price").cast("bigint"), last),
        "_o_type": F.coalesce(F.col("type").cast("bigint"), last)})
    s = ordered_scan(p, ["gid"], ["_o_ts", "_o_price", "_o_type"],
                     [Scan("_low", "argmin", "price", payload=("type", "ts"))])
    return s.select("gid", "type", "price", "ts", F.col("_low").cast("int").alias("low_price"),
                    F.col("_low_type").cast("int").alias("low_type"),
                    F.timestamp_micros("_low_ts").alias("low_ts"))


GOODS_LOWEST_PRICE_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY gid ORDER BY ts ASC NULLS LAST,
                  price ASC NULLS LAST, type ASC NULLS LAST) AS rn FROM goods_prices),
b AS (SELECT *, min(CASE WHEN price IS NOT NULL THEN {'p': price, 'rn': rn, 'type': type, 'ts': ts} END)
             OVER (PARTITION BY gid ORDER BY rn) AS low FROM n)
SELECT gid, type, price, ts, low.p AS low_price, low.type AS low_type, low.ts AS low_ts FROM b
"""


def category_sales_as_of_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price totals per category name, each event under the name its type had then.

    Names and events of a type form one ordered stream in which the latest name is
    carried on to the events after it, so a type with many names or most of all
    events needs no join of every event with every name.
    """
    us = F.unix_micros("ts")
    names = (_types(spark, data_dir).where("type IS NOT NULL AND ts IS NOT NULL")
             .groupBy("type", us.alias("at")).agg(F.max("tname").alias("tname"))
             .select("type", "at", F.lit(0).alias("is_event"), F.col("at").alias("since"), "tname",
                     F.lit(None).cast("int").alias("price")))
    events = _prices(spark, data_dir).select(
        "type", F.coalesce(us, F.lit(-(1 << 63))).alias("at"), F.lit(1).alias("is_event"),
        F.lit(None).cast("bigint").alias("since"), F.lit(None).cast("string").alias("tname"), "price")
    s = ordered_scan(names.unionByName(events), ["type"], ["at", "is_event"],
                     [Scan("_name", "argmax", "since", payload=("tname",))])
    day = F.when(F.col("at") > -(1 << 63), F.to_date(F.timestamp_micros("at")))
    return (s.where("is_event = 1").groupBy(day.alias("day"), F.col("_name_tname").alias("category"))
            .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_rows")))


CATEGORY_SALES_AS_OF_DAILY_SQL = """
WITH n AS (SELECT type, ts, max(tname) AS tname FROM goods_types WHERE type IS NOT NULL GROUP BY 1, 2)
SELECT CAST(p.ts AS DATE) AS day, n.tname AS category, CAST(sum(p.price) AS BIGINT) AS total,
       count(*) AS n_rows
FROM goods_prices p ASOF LEFT JOIN n ON p.type = n.type AND p.ts >= n.ts
GROUP BY 1, 2
"""


# --------------------------------------------------------------- catalog

def goods_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current catalog: latest price, category name and description of every goods code.

    Of rows of the same latest time the highest price (then type), name or description counts.
    Latest rows come from maxima, which combine before the shuffle, so repeated codes cost little.
    """
    from eventide.session import work_dir
    out = work_dir(spark, "catalog") + "/goods"
    prices = _prices(spark, data_dir).groupBy("gid").agg(
        F.max(F.when(F.col("price").isNotNull(), F.struct("ts", "price", "type"))).alias("p"))
    infos = _infos(spark, data_dir).groupBy("gid").agg(F.max(F.when(F.col("info").isNotNull(), F.struct("ts", "info"))).alias("i"))
    names = _types(spark, data_dir).groupBy(F.col("type").alias("_type")).agg(F.max(F.struct("ts", "tname")).alias("t"))
    (prices.join(infos, "gid", "full").join(names, F.col("p.type") == F.col("_type"), "left")
     .select("gid", "p.type", F.col("t.tname").alias("category"), "p.price", F.col("p.ts").alias("priced_at"), "i.info")
     .write.parquet(out))
    return spark.read.parquet(out)


GOODS_CATALOG_JOB_SQL = """
WITH p AS (SELECT gid, price, type, ts, row_number() OVER (PARTITION BY gid ORDER BY ts DESC, price DESC, type DESC NULLS LAST) AS k
           FROM goods_prices WHERE price IS NOT NULL),
i AS (SELECT gid, info, row_number() OVER (PARTITION BY gid ORDER BY ts DESC, info DESC) AS k FROM goods_info WHERE info IS NOT NULL),
t AS (SELECT type, tname, row_number() OVER (PARTITION BY type ORDER BY ts DESC, tname DESC NULLS LAST) AS k FROM goods_types),
g AS (SELECT gid FROM goods_prices UNION SELECT gid FROM goods_info)
SELECT g.gid, p.type, t.tname AS category, p.price, make_timestamp(epoch_us(p.ts)) AS priced_at, i.info
FROM g LEFT JOIN p ON g.gid = p.gid AND p.k = 1 LEFT JOIN i ON g.gid = i.gid AND i.k = 1 LEFT JOIN t ON p.type = t.type AND t.k = 1
"""
