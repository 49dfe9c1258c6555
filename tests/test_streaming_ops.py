"""Streaming forms of the operators match their batch forms on replayed rows.

Rows are made up for the test. Each replay ends with a far-future row that
moves the watermark past every real window; that row is left out of the
comparison.
"""

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.operators.joins import interval_join as batch_interval_join
from eventide.operators.sessions import session_summary
from eventide.streaming import operators as so

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _land(spark, rows, schema, path, chunks=3):
    df = spark.createDataFrame(rows, schema)
    n = len(rows)
    for i in range(chunks):
        part = rows[i * n // chunks:(i + 1) * n // chunks]
        spark.createDataFrame(part, schema).write.mode("overwrite").parquet(f"{path}/c={i}")
    return df


def _run(df, path, name):
    q = (df.writeStream.outputMode("append").format("parquet")
         .option("path", f"{path}/out").option("checkpointLocation", f"{path}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination(300)
    assert q.exception() is None
    return df.sparkSession.read.parquet(f"{path}/out")


def _events():
    rows = []
    for i in range(300):
        user = ["a", "b", "c", None][i % 4]
        ts = T0 + dt.timedelta(milliseconds=1700 * i + (i % 7) * 300)
        rows.append((user, ts))
    rows.append(("end", T0 + dt.timedelta(days=2)))
    return rows


def test_stream_windows_match_batch(spark, tmp_path):
    rows = _events()
    batch = _land(spark, rows, "user string, ts timestamp", str(tmp_path / "in"))
    stream = spark.readStream.schema("user string, ts timestamp").parquet(str(tmp_path / "in"))
    out = _run(so.windowed(stream, ["user"], "ts", 10, 0, [F.count(F.lit(1)).alias("n")]),
               str(tmp_path), "w")
    exp = (windows.tumble(batch, "ts", 10).groupBy("user", "window_start", "window_end")
           .agg(F.count(F.lit(1)).alias("n")))
    keep = F.col("user").isNull() | (F.col("user") != "end")
    assert _sorted(out.where(keep).collect()) == _sorted(exp.where(keep).collect())


def test_stream_sessions_match_batch(spark, tmp_path):
    rows = [(u, t) for u, t in _events() if u is not None]
    batch = _land(spark, rows, "user string, ts timestamp", str(tmp_path / "in"))
    stream = spark.readStream.schema("user string, ts timestamp").parquet(str(tmp_path / "in"))
    out = _run(so.sessions(stream, ["user"], "ts", 5, 0, [F.count(F.lit(1)).alias("n")]),
               str(tmp_path), "s")
    exp = session_summary(batch, ["user"], "ts", 5, [F.count(F.lit(1)).alias("n")])
    keep = F.col("user") != "end"
    cols = ["user", "session_start", "session_end", "n"]
    assert sorted(out.where(keep).select(cols).collect()) == sorted(exp.where(keep).select(cols).collect())


def test_stream_interval_join_matches_batch(spark, tmp_path):
    left = [(f"g{i % 5}", T0 + dt.timedelta(seconds=2 * i)) for i in range(120)]
    right = [(f"g{i % 5}", T0 + dt.timedelta(seconds=3 * i + 1)) for i in range(80)]
    left.append(("end", T0 + dt.timedelta(days=1)))
    right.append(("end", T0 + dt.timedelta(days=1)))
    lb = _land(spark, left, "gid string, lt timestamp", str(tmp_path / "l"))
    rb = _land(spark, right, "gid string, rt timestamp", str(tmp_path / "r"))
    ls = spark.readStream.schema("gid string, lt timestamp").parquet(str(tmp_path / "l"))
    rs = spark.readStream.schema("gid string, rt timestamp").parquet(str(tmp_path / "r"))
    j = so.interval_join(ls, rs, ["gid"], "lt", "rt", -3, 3, 10)
    out = _run(j.select("l.gid", "lt", "rt"), str(tmp_path), "j")
    exp = batch_interval_join(lb, rb, ["gid"], "lt", "rt", -3, 3).select(lb["gid"], "lt", "rt")
    assert sorted(out.collect()) == sorted(exp.collect())


def test_scans_of_micro_batches_equal_one_scan(spark, tmp_path):
    from eventide.operators.scan import Scan, ordered_scan
    from eventide.streaming.carried import CarriedTables
    from eventide.streaming.ordered import scan_with_past
    # made-up rows in seq order; key 7 starts late, key 1 has most rows, the third batch is empty and the last one is replayed
    rows = [(i, 7 if i > 90 and i % 5 == 0 else [1, 1, 2, None][i % 4], (i * 37) % 11 - 3, 1) for i in range(1, 161)]
    schema = "seq long, k int, v long, one long"
    scans = [Scan("cnt", "sum", "one"), Scan("top", "max", "v"), Scan("before", "max_excl", "v"), Scan("lag2", "lag", "seq", k=2)]
    tables = CarriedTables(str(tmp_path))
    for batch_id, (a, b) in enumerate([(0, 3), (3, 70), (70, 70), (70, 120), (120, 160), (120, 160)]):
        batch = spark.createDataFrame(rows[a:b], schema)
        tables.write(scan_with_past(batch, tables, min(batch_id, 4), ["k"], ["seq"], scans, {"one": "cnt", "v": "top"}, keep=2), "results", min(batch_id, 4))
    expected = ordered_scan(spark.createDataFrame(rows, schema), ["k"], ["seq"], scans)
    cols = ["seq", "k", "cnt", "top", "before", "lag2"]
    assert _sorted(tables.all(spark, "results").select(cols).collect()) == _sorted(expected.select(cols).collect())


def test_stream_top_groups_per_window_matches_batch(spark, tmp_path):
    from eventide.plans import goods
    # made-up price events; a null type and a null price included
    rows = []
    for i in range(400):
        t = T0 + dt.timedelta(milliseconds=350 * i)
        typ = None if i % 17 == 0 else (i * 7) % 6
        price = None if i % 23 == 0 else (i * 13) % 50 + 1
        rows.append((f"g{i % 9}", typ, price, t))
    rows.append(("end", 99, 1, T0 + dt.timedelta(days=1)))
    schema = "gid string, type int, price int, ts timestamp"
    _land(spark, rows, schema, str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    out = _run(so.top_groups_per_window(stream, "type", "price", "ts", 5, 0, 3), str(tmp_path), "t")
    d = tmp_path / "tables"
    spark.createDataFrame(rows, schema).write.parquet(str(d / "goods_prices.parquet"))
    exp = goods.top_types_per_window(spark, str(d))
    keep = F.col("window_start") < F.lit(T0 + dt.timedelta(hours=1))
    cols = ["window_start", "window_end", "type", "total", "rn"]
    assert _sorted(out.where(keep).select(cols).collect()) == _sorted(exp.where(keep).select(cols).collect())


def test_csv_helpers_round_trip_quotes_and_spaces(spark, tmp_path):
    from eventide.sources import files
    rows = [(1, 'a "quoted", field', " lead"), (2, "line\nbreak", None), (3, "", "trail ")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    files.write_csv(df, str(tmp_path / "c"))
    back = files.read_csv(spark, str(tmp_path / "c"), "id INT, a STRING, b STRING")
    got = {r.id: (r.a, r.b) for r in back.collect()}
    assert got == {1: ('a "quoted", field', " lead"), 2: ("line\nbreak", None),
                   3: (None, "trail ")}
