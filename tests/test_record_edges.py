"""Records at the edge of what a parser, a file format or a slow partition allows (made-up values)."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions import text
from eventide.operators import dataflow
from eventide.plans import activity, catalog, chat, staff
from eventide.sources import feeds
from eventide.streaming import topics


def test_behavior_records_have_exactly_two_fields(spark):
    values = ["2,buy", '2,"buy"', "2,buy,", "4,buy,,", "2", "2,", "x,buy", ""]
    f = feeds.behavior_fields(F.col("value"))
    got = spark.createDataFrame([(v,) for v in values], "value string").select("value", F.coalesce(f["ok"], F.lit(False)).alias("ok"))
    assert [r.value for r in got.collect() if r.ok] == ["2,buy", '2,"buy"']


def test_huge_millis_give_no_time_and_no_error(spark):
    values = ["a:b:1772409600000", "a:b:" + "9" * 17, "a:b:" + "9" * 23]
    f = feeds.chat_fields(F.col("value"))
    got = spark.createDataFrame([(v,) for v in values], "value string").select(f["ts"].isNull().alias("none"), f["error"].alias("error")).collect()
    assert [(r.none, r.error) for r in got] == [(False, None), (True, None), (True, None)]


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = [(1, "", None), (2, 'a "b", c\nd', ""), (3, " x ", "t:1")]
    catalog.write_csv(spark.createDataFrame(rows, catalog.MOVIE_SCHEMA), str(tmp_path / "m"))
    assert sorted(map(tuple, catalog.read_csv(spark, str(tmp_path / "m"), catalog.MOVIE_SCHEMA).collect())) == rows


def test_salaries_too_large_for_the_column_are_quarantined(spark):
    lines = ['{"empno": 1, "sal": 12.5}', '{"empno": 2, "sal": 123456789012.0}', '{"empno": 3, "comm": 99999999999}', '{"empno": 4, "sal": null}']
    found = staff.parse_staff(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.empno: r.reason for r in found} == {1: None, 2: "bad_sal", 3: "bad_comm", 4: None}


def test_smallest_amounts_do_not_stop_the_countdown(spark, tmp_path):
    rows = [(1, "1,1,-2147483648"), (2, "1,1,2147483647"), (3, "1,1,51")]
    spark.createDataFrame(rows, "seq long, line string").selectExpr("seq", "timestamp'2026-03-02' AS received_at", "line").write.parquet(str(tmp_path / "activity_lines.parquet"))
    found = {r.seq: (r.remainder, r.steps) for r in activity.iterate_countdown(spark, str(tmp_path)).collect()}
    assert found == {1: (None, 1), 2: (7, 214748364), 3: (1, 5)}


def test_keyed_callbacks_get_whole_groups_across_batches(spark):
    import pandas as pd
    rows = spark.range(5000).selectExpr("nullif(id % 7, 3) AS k", "id AS v")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = dataflow.process_keyed(rows, ["k"], lambda key, g: pd.DataFrame({"k": [key[0]], "n": [len(g)], "total": [g["v"].sum()]}), "k long, n long, total long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(str, found)) == sorted(map(str, rows.groupBy("k").agg(F.count("*").alias("n"), F.sum("v").alias("total")).collect()))


def test_word_count_keeps_records_of_a_lagging_partition(spark, tmp_path):
    source, checkpoint, out = (str(tmp_path / x) for x in ("in", "ck", "out"))

    def land(rows):
        spark.sql("SELECT * FROM VALUES " + ",".join(f"({p}, {o}L, TIMESTAMP'2026-03-02 {t}', CAST(NULL AS STRING), 'u:{w}:1772409600000')" for p, o, t, w in rows)
                  + " AS t(topic_partition, record_offset, record_time, msg_key, value)").coalesce(1).write.mode("append").parquet(source)

    land([(0, 1, "03:00:00", "early")])
    topics.run_word_count(spark, source, checkpoint, out)
    land([(1, 1, "00:00:00", "lagging"), (0, 2, "04:00:00", "late"), (0, 1, "03:00:00", "early")])
    topics.run_word_count(spark, source, checkpoint, out)
    assert {r.word: r.n for r in topics.read_word_counts(spark, out).collect()} == {"early": 1, "lagging": 1, "late": 1}


def test_lines_and_ciphertext_keep_line_breaks(spark, tmp_path):
    values = ["a\nb", "50%0A\r\n%25", "", "\t x"]
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)] + [(1, 9, None)],
                                 "topic_partition int, record_offset long, value string")
    lines = rows.select(text.one_line(F.col("value")).alias("line"))
    assert lines.where(F.col("line").rlike("[\\r\\n]")).isEmpty()
    assert [r[0] for r in lines.select(text.from_one_line(F.col("line"))).collect()] == [*values, None]
    key, path = F.lit(b"0123456789abcdef"), str(tmp_path / "lines")
    chat.write_encrypted(rows, key, path)
    assert spark.read.text(path).where("value not rlike '^[A-Za-z0-9+/]+=*$'").isEmpty()
    back = chat.read_encrypted(spark, path, key).orderBy("topic_partition", "record_offset")
    assert list(map(tuple, back.collect())) == list(map(tuple, rows.collect()))
