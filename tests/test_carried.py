"""Merged spans, offset ranges, late events and rolling files, on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventide.operators import spans
from eventide.streaming import archive, carried, measures, topics


def test_merged_spans_equal_brute_force(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["a", "a", "a", None]), a := pick.randrange(-50, 300), a + pick.choice([0, 0, 3, 40]), 1) for _ in range(150)]
    df = spark.createDataFrame(rows, "k string, first long, last long, n long")
    for reach in (0, 1, 5):
        expected = []
        for key in ("a", None):
            run = None
            for _, a, b, _ in sorted((r for r in rows if r[0] == key), key=lambda r: r[1:]):
                if run and a <= run[2] + reach:
                    run[2], run[3] = max(run[2], b), run[3] + 1
                else:
                    expected.append(run := [key, a, b, 1])
        for bits in (3, 20):
            found = spans.merged(df, ["k"], reach, [F.sum("n").alias("n")], bits).select("k", "first", "last", "n").collect()
            assert sorted(map(str, map(list, found))) == sorted(map(str, expected))


def test_rows_outside_of_spans(spark):
    known = spark.createDataFrame([("a", 3, 40), ("a", 50, 50), (None, 0, 9)], "k string, first long, last long")
    rows = spark.range(60).select(F.explode(F.array(F.lit("a"), F.lit("b"), F.lit(None))).alias("k"), F.col("id").alias("at"))
    expected = {(k, at) for k in ("a", "b", None) for at in range(60)
                if not (k == "a" and (3 <= at <= 40 or at == 50) or k is None and at <= 9)}
    for bits in (2, 10):
        found = [tuple(r) for r in spans.outside(rows, "at", known, ["k"], bits).collect()]
        assert len(found) == len(expected) and set(found) == expected


def _land(spark, folder, rows):
    spark.sql("SELECT * FROM VALUES " + ",".join(f"({p}, {o}L, TIMESTAMP'2026-03-02 {t}', CAST(NULL AS STRING), '{v}')" for p, o, t, v in rows)
              + " AS t(topic_partition, record_offset, record_time, msg_key, value)").coalesce(1).write.mode("append").parquet(folder)


def test_new_records_are_not_shuffled_to_find_those_read_before(spark, tmp_path):
    tables = carried.CarriedTables(str(tmp_path))
    read = spark.range(1000).select(F.lit("chat").alias("topic"), F.lit(0).alias("topic_partition"), F.col("id").alias("record_offset"))
    carried.received(read, tables, 0)
    batch = tables.write(read.unionByName(read.withColumn("record_offset", F.col("record_offset") + 900)), "landed", 1)
    new = carried.unread(batch, tables, 1)
    assert sorted(r.record_offset for r in new.collect()) == list(range(1000, 1900))
    assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()


def test_late_records_close_gaps_and_join_sessions(spark, tmp_path):
    chat, behavior = str(tmp_path / "chat"), str(tmp_path / "behavior")
    runs = [([(0, 1, "00:00:00", "u:x:1772409600000"), (0, 3, "00:00:08", "u:x:1772409608000")], [(0, 7, "00:01:00", "1,view")]),
            ([(0, 2, "00:00:04", "u:late:1772409604000"), (0, 1, "00:00:00", "u:x:1772409600000")], [(0, 7, "00:01:00", "1,view"), (0, 9, "00:01:05", "bad")])]
    seen = []
    for chats, acts in runs:
        _land(spark, chat, chats)
        _land(spark, behavior, acts)
        topics.run_topic_ranges(spark, {"chat": chat, "behavior": behavior}, str(tmp_path / "c1"), str(tmp_path / "ranges"))
        topics.run_site_sessions(spark, chat, behavior, str(tmp_path / "c2"), str(tmp_path / "sessions"))
        ranges = {tuple(r)[2:] for r in topics.read_topic_ranges(spark, str(tmp_path / "ranges")).where("topic = 'chat'").collect()}
        seen.append((ranges, sorted((r.n_chat, r.n_behavior) for r in topics.read_site_sessions(spark, str(tmp_path / "sessions")).collect())))
    assert seen == [({(1, 1, 0), (3, 3, 0)}, [(0, 1), (1, 0), (1, 0)]), ({(1, 3, 1)}, [(0, 1), (3, 0)])]


def test_late_messages_and_prices_still_count(spark, tmp_path):
    source, prices = str(tmp_path / "chat"), str(tmp_path / "prices")
    # made-up records; the second run brings what is a day behind, and one copy
    chats = [[(0, 1, "00:00:00", "u:a:1772409600000"), (0, 2, "00:00:08", "u:b:1772409608000"), (0, 3, "23:00:00", "v:c:1772492400000")],
             [(0, 4, "23:00:01", "u:late:1772409604000"), (0, 1, "00:00:00", "u:a:1772409600000")]]
    events = [[("g", 1, 5, 0), ("g", 2, 7, 1), ("g", 1, 1, 80_000)], [("g", 1, 3, 2), ("g", None, None, 3)]]
    for new_chats, new_events in zip(chats, events):
        _land(spark, source, new_chats)
        spark.createDataFrame(new_events, "gid string, type int, price int, at long").selectExpr(
            "gid", "type", "price", "timestamp_seconds(1772409600 + at) AS ts").write.mode("append").parquet(prices)
        topics.run_chat_sessions(spark, source, str(tmp_path / "c1"), str(tmp_path / "sessions"))
        measures.run_top_types(spark, prices, str(tmp_path / "c2"), str(tmp_path / "totals"))
    assert sorted((r.user, r.n_msgs) for r in topics.read_chat_sessions(spark, str(tmp_path / "sessions")).collect()) == [("u", 3), ("v", 1)]
    ranked = measures.read_top_types(spark, str(tmp_path / "totals")).orderBy("window_start", "rn").collect()
    assert [(r.type, r.total, r.rn) for r in ranked] == [(1, 8, 1), (2, 7, 2), (None, None, 3), (1, 1, 1)]


def test_files_roll_by_size_age_and_idle_time():
    times = iter([0, 1, 2, 3, 9, 10, 14, 18, 22, 26])
    rows = [4, 4, 4, 1, 1, 1, 1, 1, 1, 1]
    parts = list(archive.rolled(rows, lambda n: n, most_bytes=10, most_age_s=12, most_idle_s=5, clock=lambda: next(times)))
    # over 10 bytes after the third row, idle for 6 s before the fifth, 13 s old before the eighth
    assert [len(p) for p in parts] == [3, 1, 4, 2]


def test_an_uncommitted_part_is_never_read(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(k, x) for k, x in enumerate([" a,b ", "", "line\nbreak", "é" * 3000, "last"])]
    spark.createDataFrame(rows, "seq long, line string").selectExpr("seq", "timestamp'2026-03-02' AS received_at", "line").write.parquet(source)
    archive.run_archive(spark, source, str(tmp_path / "ck"), out)
    (tmp_path / "out" / "parts" / "part-lost.json").write_text('{"seq": 99, "received_us": 0, "line": "from a failed attempt"}\n')
    assert sorted((r.seq, r.line) for r in archive.read_archive(spark, out).collect()) == rows
