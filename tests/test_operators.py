"""Operators on small built rows, including odd rows (nulls, ties, edges)."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.operators import changelog, lateness, patterns, ranking, windows
from eventide.operators.scan import Scan, ordered_scan
from eventide.plans.catalog import genre_scores
from eventide.sources import files

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_tumble_boundaries_are_start_inclusive(spark):
    df = spark.createDataFrame([(_t(0),), (_t(4.999),), (_t(5),), (_t(9.999),)], "ts timestamp")
    got = sorted((r.ts, r.window_start, r.window_end)
                 for r in windows.tumble(df, "ts", 5).collect())
    assert [(w, e) for _, w, e in got] == [(_t(0), _t(5))] * 2 + [(_t(5), _t(10))] * 2


def test_hop_puts_each_row_in_two_windows(spark):
    df = spark.createDataFrame([(_t(7),)], "ts timestamp")
    got = sorted((r.window_start, r.window_end) for r in windows.hop(df, "ts", 10, 5).collect())
    assert got == [(_t(0), _t(10)), (_t(5), _t(15))]


def test_cumulate_windows_grow_by_step(spark):
    df = spark.createDataFrame([(_t(12),)], "ts timestamp")
    got = sorted((r.window_start, r.window_end) for r in
                 windows.cumulate(df, "ts", 5, 30).collect())
    assert got == [(_t(0), _t(15)), (_t(0), _t(20)), (_t(0), _t(25)), (_t(0), _t(30))]


def test_lateness_classes(spark):
    end = _t(10)
    rows = [(None, end), (_t(9), end), (_t(10), end), (_t(14.999), end), (_t(15), end)]
    df = spark.createDataFrame(rows, "wm timestamp, window_end timestamp")
    got = [r.c for r in df.select(lateness.lateness(F.col("wm"), F.col("window_end"), 5000)
                                  .alias("c")).collect()]
    assert got == ["on_time", "on_time", "late", "late", "too_late"]


def test_top_n_breaks_ties_and_keeps_null_group(spark):
    rows = [(None, 5, "x"), (None, 5, "a"), (1, 9, "b"), (1, 9, "a"), (1, 1, "c"), (1, 7, "d")]
    df = spark.createDataFrame(rows, "k int, v int, g string")
    got = sorted((r.k if r.k is not None else -1, r.rn, r.g) for r in
                 ranking.top_n(df, ["k"], [F.col("v").desc(), F.col("g")], 2).collect())
    assert got == [(-1, 1, "a"), (-1, 2, "x"), (1, 1, "a"), (1, 2, "b")]


def test_top2_floor_counts_duplicates_and_skips_non_positive(spark):
    rows = [(1, 200), (1, 200), (1, 100), (2, 0), (2, -5), (3, 50)]
    got = {r.k: (r.first, r.second) for r in ranking.top2_floor(
        spark.createDataFrame(rows, "k int, price int"), ["k"], "price").collect()}
    assert got == {1: (200, 200), 2: (0, 0), 3: (50, 0)}


def test_changelog_materialize_and_net(spark):
    rows = [("+I", "Alice", 12, 1), ("+I", "Bob", 5, 2), ("-U", "Alice", 12, 3),
            ("+U", "Alice", 120, 4), ("-D", "Bob", 5, 5)]
    df = spark.createDataFrame(rows, "op string, name string, value int, seq long")
    cur = changelog.materialize(df, ["name"]).collect()
    assert [(r.name, r.value) for r in cur] == [("Alice", 120)]
    net = sorted((r.name, r.value, r.net) for r in
                 changelog.net_counts(df, ["name", "value"]).collect())
    assert net == [("Alice", 120, 1)]


def test_min_scan(spark):
    rows = [(1, i, v) for i, v in enumerate([5, None, 3, 8, 1])]
    df = spark.createDataFrame(rows, "k int, o long, v int")
    got = [r.m for r in ordered_scan(df, ["k"], ["o"], [Scan("m", "min", "v")]).orderBy("o").collect()]
    assert got == [5, 5, 3, 3, 1]


def test_sql_functions_match_column_forms(spark):
    udfs.register_sql_functions(spark)
    # made-up movie rows for the test, with bad pairs
    rows = [("drama:8_ comedy:7",), ("war4_x:y_:3",), (None,), ("",), ("A:1_A:1",)]
    df = spark.createDataFrame(rows, "types string")
    df.createOrReplaceTempView("movies_for_test")
    got = [r.g for r in spark.sql("SELECT genre_scores(types) AS g FROM movies_for_test").collect()]
    exp = [r.g for r in df.select(genre_scores(F.col("types")).alias("g")).collect()]
    assert got == exp
    assert spark.sql("SELECT length_tag('ab🙂') AS t").first().t == "ab🙂--3"


def test_text_and_json_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b"), (2, "x\ty")], "id int, s string")
    files.write_text_lines(df.select("s"), str(tmp_path / "t"))
    assert sorted(r.value for r in files.read_text_lines(spark, str(tmp_path / "t")).collect()) \
        == ["a b", "x\ty"]
    p = tmp_path / "j"
    p.mkdir()
    (p / "part.json").write_text('{"id": 1, "s": "ok"}\n{"id": 2,\n', encoding="utf-8")
    j = files.read_json_lines(spark, str(p), "id INT, s STRING, _corrupt_record STRING")
    got = [(r.id, r.s, r._corrupt_record is not None) for r in j.collect()]
    assert (1, "ok", False) in got
    assert any(bad for _, _, bad in got)


def _model_runs(seq, min_len, max_len):
    out = set()
    by_user = {}
    for u, b, o in seq:
        by_user.setdefault(u, []).append((o, b))
    for u, evs in by_user.items():
        carts = [o for o, b in sorted(evs) if b == "cart"]
        for i in range(len(carts)):
            for j in range(i, len(carts)):
                n = j - i + 1
                if n >= min_len and (max_len is None or n <= max_len):
                    out.add((u, carts[i], carts[j], n))
    return out


def _model_pairs(seq):
    out = set()
    by_user = {}
    for u, b, o in seq:
        by_user.setdefault(u, []).append((o, b))
    for u, evs in by_user.items():
        evs.sort()
        for i, (oa, ba) in enumerate(evs):
            for ob, bb in evs[i + 1:]:
                if ba == "cart" and bb == "buy":
                    out.add((u, oa, ob))
    return out


_seq = st.lists(st.tuples(st.sampled_from([1, 2, 7]), st.sampled_from(["cart", "buy", "view"])),
                min_size=0, max_size=40)


@settings(max_examples=8, deadline=None)
@given(_seq, st.integers(1, 3), st.one_of(st.none(), st.integers(3, 4)))
def test_pattern_runs_and_pairs_match_model(spark, events, min_len, max_len):
    seq = [(u, b, i) for i, (u, b) in enumerate(events)]
    df = spark.createDataFrame(seq or [(0, "view", -1)], "u int, b string, o long")
    if not seq:
        df = df.where("o >= 0")
    r = patterns.ranked(df, ["u"], ["o"], F.col("b") == "cart")
    runs = patterns.runs(r, ["u"], "rank", "o", min_len, max_len)
    got = {(x.u, x.first_o, x.last_o, x.n) for x in runs.collect()}
    assert got == _model_runs(seq, min_len, max_len)
    pairs = patterns.pairs_followed_by_any(df, ["u"], ["o"], F.col("b") == "cart",
                                           F.col("b") == "buy", "o")
    assert {(x.u, x.first_o, x.then_o) for x in pairs.collect()} == _model_pairs(seq)


@pytest.mark.parametrize("kind", ["runs", "pairs"])
def test_matches_of_busy_keys_come_from_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(patterns, "BLOCK_EVENTS", 4)
    # made-up events: one busy user and a few others
    seq = [(7 if i % 5 else i % 3, ["cart", "cart", "buy", "view"][i % 4], i) for i in range(90)]
    df = spark.createDataFrame(seq, "u int, b string, o long")
    if kind == "runs":
        r = patterns.ranked(df, ["u"], ["o"], F.col("b") == "cart")
        found, expected = patterns.runs(r, ["u"], "rank", "o", 2, None), _model_runs(seq, 2, None)
    else:
        found = patterns.pairs_followed_by_any(df, ["u"], ["o"], F.col("b") == "cart", F.col("b") == "buy", "o")
        expected = _model_pairs(seq)
    # the matches are unfolded after the last shuffle
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan.split("Exchange")[0] and "Generate" not in "".join(plan.split("Exchange")[1:])
    rows = [tuple(x) for x in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def _model_lateness(rows, delay_ms, size_s, lateness_ms):
    """Per row id: (wm in ms or None, class), processing rows in arrival order."""
    out, best = {}, None
    for rid, ts_ms in rows:
        wm = None if best is None else best - delay_ms
        end = (ts_ms // (size_s * 1000) + 1) * size_s * 1000
        if wm is None or wm < end:
            cls = "on_time"
        elif wm < end + lateness_ms:
            cls = "late"
        else:
            cls = "too_late"
        out[rid] = (wm, cls)
        best = ts_ms if best is None else max(best, ts_ms)
    return out


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=60), st.integers(0, 3000))
def test_watermark_classification_matches_model(spark, offsets_ms, delay_ms):
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(i, base + o) for i, o in enumerate(offsets_ms)]
    df = spark.createDataFrame(rows, "rid long, ms long").withColumn(
        "ts", F.timestamp_millis("ms"))
    w = lateness.with_watermark(df, ["rid"], "ts", delay_ms)
    w = windows.tumble(w, "ts", 10)
    got = {r.rid: (None if r.wm is None else int(r.wm_ms), r.c) for r in w.select(
        "rid", "wm", F.unix_millis("wm").alias("wm_ms"),
        lateness.lateness(F.col("wm"), F.col("window_end"), 5000).alias("c")).collect()}
    assert got == _model_lateness(rows, delay_ms, 10, 5000)


def test_split_outputs_main_keeps_every_row(spark):
    from eventide.operators import dataflow
    df = spark.createDataFrame([("a",), ("bb",), ("ccc",), ("d",)], "w string")
    outs = dataflow.split_outputs(df, [("one", F.length("w") == 1), ("two", F.length("w") == 2)])
    assert sorted(r.w for r in outs["main"].collect()) == ["a", "bb", "ccc", "d"]
    assert sorted(r.w for r in outs["one"].collect()) == ["a", "d"]
    assert [r.w for r in outs["two"].collect()] == ["bb"]


def test_redistribute_layouts(spark):
    from eventide.operators import dataflow
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    for how, kw in [("even", {}), ("key", {"keys": ["k"]}), ("range", {"keys": ["id"]}),
                    ("custom", {"by": F.col("k")})]:
        out = dataflow.redistribute(df, how, num=4, **kw)
        assert out.rdd.getNumPartitions() == 4 and out.count() == 100
    per = dataflow.redistribute(df, "key", num=4, keys=["k"]).withColumn(
        "p", F.spark_partition_id()).groupBy("k").agg(F.count_distinct("p").alias("n"))
    assert per.where("n > 1").count() == 0


def test_pandas_udf_registration(spark):
    udfs.register_pandas_udf(spark, "twice_len", lambda s: s.str.len() * 2, "long")
    assert spark.sql("SELECT twice_len('abc') AS n").first().n == 6


def test_dimension_join_matches_sparks_join_with_and_without_broadcast(spark):
    from eventide.operators.joins import join_dimension
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")],
                                 "k int, v string")
    dim = spark.createDataFrame([(1, "one"), (3, "three"), (3, "three again")],
                                "dk int, name string")
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for how in ("inner", "left", "right", "full"):
        expected = fact.join(dim, fact.k == dim.dk, how).collect()
        for most in (limit, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
            got = join_dimension(fact, dim, "k", "dk", how).collect()
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            assert sorted(got, key=key) == sorted(expected, key=key), (how, most)
