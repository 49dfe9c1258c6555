"""Jobs checked by invariants, round trips and brute-force models rather than SQL."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import activity, chat, staff
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid():
    return os.path.join(data_root(), "sf0.01")


def test_encrypted_relay_round_trip(spark, mid):
    d = mid
    assert_same(chat.encrypted_relay_job(spark, d), duck(d), chat.ENCRYPTED_RELAY_JOB_SQL)


def test_encrypted_files_hold_no_plaintext_and_wrong_key_gives_null(spark, tmp_path):
    # made-up records for the test
    rows = [(0, 1, "alice:a secret message here:1772400000000"), (0, 2, ""),
            (1, 3, "bob:另一条消息 🙂:1772400000001")]
    df = spark.createDataFrame(rows, "topic_partition int, record_offset bigint, value string")
    key = F.unhex(F.lit("00112233445566778899aabbccddeeff"))
    out = str(tmp_path / "lines")
    chat.write_encrypted(df, key, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in os.listdir(out) if f.startswith("part-"))
    assert "secret" not in text and "alice" not in text
    back = {(r.topic_partition, r.record_offset): r.value
            for r in chat.read_encrypted(spark, out, key).collect()}
    assert back == {(a, b): c for a, b, c in rows}
    wrong = F.unhex(F.lit("ffeeddccbbaa99887766554433221100"))
    assert all(r.value is None for r in chat.read_encrypted(spark, out, wrong).collect())


def test_encryption_with_bad_key_fails(spark, tmp_path):
    df = spark.createDataFrame([(0, 1, "x")], "topic_partition int, record_offset bigint, value string")
    with pytest.raises(Exception):
        chat.write_encrypted(df, F.unhex(F.lit("0011")), str(tmp_path / "bad"))


def test_generate_table_ranges_and_determinism(spark, mid):
    n = spark.read.parquet(os.path.join(mid, "activity_lines.parquet")).count()
    g1 = activity.generate_table(spark, mid)
    rows = g1.collect()
    assert len(rows) == n
    assert sorted(r.f_sequence for r in rows) == list(range(1, n + 1))
    assert all(1 <= r.f_random <= 1000 for r in rows)
    assert all(len(r.f_random_str) == 10 and r.f_random_str.isascii() and r.f_random_str.isalpha()
               for r in rows)
    assert len({r.ts for r in rows}) == 1
    again = {r.f_sequence: (r.f_random, r.f_random_str) for r in activity.generate_table(spark, mid).collect()}
    assert again == {r.f_sequence: (r.f_random, r.f_random_str) for r in rows}


def test_pattern_group_repeat_matches_model(spark, mid):
    got = sorted((tuple(r.dept_empnos), tuple(r.rich_empnos))
                 for r in staff.pattern_group_repeat(spark, mid).collect())
    rows = sorted((r.empno, r.line, r.deptno, r.sal)
                  for r in staff.staff_rows(spark, mid).select("empno", "line", "deptno", "sal").collect())
    exp = []
    last_d = None
    prev_d_at = []
    for i, (e, _, d, s) in enumerate(rows):
        prev_d_at.append(last_d)
        if d == 20:
            last_d = e
    for i in range(2, len(rows)):
        b, c, dd = rows[i - 2], rows[i - 1], rows[i]
        if (b[2] == 20 and prev_d_at[i - 2] is not None and c[3] is not None and c[3] > 1000
                and dd[3] is not None and dd[3] > 1000):
            exp.append(((prev_d_at[i - 2], b[0]), (c[0], dd[0])))
    assert got == sorted(exp)


def test_row_callback_emits_every_word(spark, mid):
    words = chat.row_callback_process(spark, mid).groupBy("word").count()
    ref = chat.word_counts(chat.chats(spark, mid)).withColumnRenamed("n", "count")
    assert sorted(words.collect()) == sorted(ref.collect())


def test_keyed_callback_reads_its_key(spark, mid):
    got = chat.keyed_callback_process(spark, mid)
    ref = chat.word_counts(chat.chats(spark, mid))
    assert sorted(got.collect()) == sorted(ref.collect())


def test_upsert_replay_leaves_table_unchanged(spark, mid, tmp_path):
    from eventide.plans import behavior
    from eventide.sources import versions
    from eventide.sources.feeds import behavior_rows
    raw = spark.read.parquet(os.path.join(mid, "behavior_feed.parquet"))
    rows = behavior_rows(raw, dedup=False)
    table = str(tmp_path / "latest")
    cut = F.lit("2026-03-05 00:00:00").cast("timestamp")
    first, second = rows.where(F.col("record_time") < cut), rows.where(F.col("record_time") >= cut)
    behavior.upsert_latest(spark, first, table)
    behavior.upsert_latest(spark, second, table)
    once = sorted(versions.read_current(spark, table).drop("_pos").collect())
    behavior.upsert_latest(spark, first, table)
    again = sorted(versions.read_current(spark, table).drop("_pos").collect())
    assert once == again
    full = sorted(behavior.latest_per_user(rows).drop("_pos").collect())
    assert once == full


def test_layout_puts_each_user_in_one_file(spark, mid, tmp_path):
    out = str(tmp_path / "by_user")
    chat.layout_by_key(chat.chats(spark, mid), out, num_files=5)
    per_user = (spark.read.parquet(out).withColumn("f", F.input_file_name())
                .groupBy("user").agg(F.count_distinct("f").alias("files")))
    assert per_user.where("files > 1").count() == 0


def test_observed_metric_matches_aggregate(spark, mid):
    words, obs = chat.observed_words(chat.chats(spark, mid))
    n = words.count()
    toks = F.split(F.col("message"), " ", -1)
    agg = chat.chats(spark, mid).agg(
        F.sum(F.size(F.filter(toks, lambda t: t == ""))).alias("e")).first().e
    assert obs.get["n_words"] == n and obs.get["n_empty"] == agg


def test_manager_chains_end_or_loop(spark):
    """A long chain, a missing manager, a loop and someone who leads into it."""
    from eventide.plans.staff import chain_heads
    rows = [(1, None), *((i, i - 1) for i in range(2, 41)), (50, 99), (51, 50), (60, 61), (61, 60), (62, 61), (70, 70), (51, 60)]
    found = {r.empno: tuple(r)[1:] for r in chain_heads(spark.createDataFrame(rows, "empno long, mgr long")).collect()}
    assert all(found[i] == ("top", 1, i - 1) for i in range(1, 41))
    assert found[50] == ("missing", 50, 0)
    assert found[51] == ("missing", 50, 1)
    assert all(found[i] == ("loop", None, None) for i in (60, 61, 62, 70))


def test_late_rows_are_added_once(spark):
    from eventide.plans.chat import add_late_rows
    schema = "user string, window_start string, window_end string"
    published = spark.createDataFrame([("a", "0", "1", 3, 0), ("b", "0", "1", 1, 0)], schema + ", n_msgs long, n_added long")
    late = spark.createDataFrame([("a", "0", "1"), ("a", "0", "1"), ("c", "5", "6")], schema)
    once = add_late_rows(published, late)
    expected = {("a", 5, 2), ("b", 1, 0), ("c", 1, 1)}
    for table in (once, add_late_rows(once, late)):
        assert {(r.user, r.n_msgs, r.n_added) for r in table.collect()} == expected
