"""The ordered scan against a brute-force Python model on small built rows.

The rows have a hot key holding 40% of them, null keys and null values, and the
scan runs over several buckets so results must cross bucket edges.
"""

import random

import pytest

from eventide.operators.scan import Scan, ordered_scan


def _rows(seed=1, n=3000):
    rnd = random.Random(seed)
    rows = []
    t = 0
    for i in range(n):
        k = 7 if rnd.random() < 0.4 else rnd.choice([1, 2, 3, None])
        v = rnd.choice([None] + list(range(-5, 50)))
        s = rnd.choice([None, "a", "b", "ü", "象"])
        t += rnd.choice([0, 1, 2, 5, 9, 10, 11, 30])
        rows.append((k, i, v, s, t))
    return rows


def _model(rows, gap):
    """Expected scan results per row id, computed key by key in order."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: r[1])
        vals = [r[2] for r in key_rows]
        ss = [r[3] for r in key_rows]
        ts = [r[4] for r in key_rows]
        best = None
        start = None
        pos = 0
        for i, r in enumerate(key_rows):
            pre = [x for x in vals[:i + 1] if x is not None]
            if vals[i] is not None and (best is None or vals[i] > best[0]):
                best = (vals[i], r[1])
            if i == 0 or ts[i] - ts[i - 1] > gap:
                start, pos = ts[i], 1
            else:
                pos += 1
            out[r[1]] = dict(
                cnt=i + 1, sm=sum(pre), mx=max(pre) if pre else None,
                mxe=max([x for x in vals[:i] if x is not None], default=None),
                fs=ss[0], pv=vals[i - 1] if i else None,
                nx=ss[i + 1] if i + 1 < len(key_rows) else None,
                lg=vals[i - 2] if i >= 2 else None,
                ln=next((x for x in ss[:i + 1][::-1] if x is not None), None),
                lne=next((x for x in vals[:i][::-1] if x is not None), None),
                nn=next((x for x in vals[i + 1:] if x is not None), None),
                am=best[0] if best else None, am_o=best[1] if best else None,
                se=start, se_pos=pos)
    return out


SCANS = [Scan("cnt", "count"), Scan("sm", "sum", "v"), Scan("mx", "max", "v"),
         Scan("mxe", "max_excl", "v"), Scan("fs", "first", "s"), Scan("pv", "prev", "v"),
         Scan("nx", "next", "s"), Scan("lg", "lag", "v", k=2), Scan("ln", "last_nonnull", "s"),
         Scan("lne", "last_nonnull_excl", "v"), Scan("nn", "next_nonnull", "v"),
         Scan("am", "argmax", "v", payload=("o",)), Scan("se", "session", "t", gap=10)]


@pytest.mark.parametrize("buckets", [1, 6, 23])
def test_keyed_scan_matches_model(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, o long, v int, s string, t long")
    got = {r["o"]: r.asDict() for r in
           ordered_scan(df, ["k"], ["o"], SCANS, num_partitions=buckets,
                        rows_per_bucket=50).collect()}
    # the session kind needs its time as the first order column
    exp = _model(rows, gap=10)
    assert len(got) == len(rows)
    for o, e in exp.items():
        g = got[o]
        for name, value in e.items():
            if name in ("se", "se_pos"):
                continue
            assert g[name] == value, (o, name, g[name], value)


@pytest.mark.parametrize("strict", [True, False])
def test_session_scan_matches_model(spark, strict):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "k int, o long, v int, s string, t long")
    got = {r["o"]: (r["se"], r["se_pos"]) for r in ordered_scan(
        df, ["k"], ["t", "o"], [Scan("se", "session", "t", gap=10, strict=strict)],
        num_partitions=9, rows_per_bucket=50).collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[4], r[1]))
        start = pos = None
        for i, r in enumerate(key_rows):
            d = r[4] - key_rows[i - 1][4] if i else None
            if i == 0 or (d > 10 if strict else d >= 10):
                start, pos = r[4], 1
            else:
                pos += 1
            assert got[r[1]] == (start, pos), (r, got[r[1]], start, pos)


def test_unkeyed_scan_and_dedup(spark):
    rows = [(i // 2, i % 5) for i in range(400)]  # every order value twice: copies
    df = spark.createDataFrame(rows, "o long, v int")
    got = ordered_scan(df, [], ["o", "v"], [Scan("c", "count"), Scan("m", "max_excl", "v")],
                       num_partitions=7, dedup=True, rows_per_bucket=20).orderBy("o", "v").collect()
    uniq = sorted(set(rows))
    assert [r.c for r in got] == list(range(1, len(uniq) + 1))
    best = None
    for r, (o, v) in zip(got, uniq):
        assert r.m == best
        best = v if best is None else max(best, v)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int, o long, v int")
    assert ordered_scan(df, ["k"], ["o"], [Scan("c", "count")]).collect() == []


def test_string_keys_with_unicode_and_nulls(spark):
    rnd = random.Random(11)
    keys = [None, "", "a", "B", "é", "ü", "象", "🙂", "a b", "zz"]
    rows = [(rnd.choice(keys), rnd.choice(keys), i, rnd.randint(-9, 9)) for i in range(2500)]
    df = spark.createDataFrame(rows, "k string, k2 string, o long, v int")
    got = {r.o: (r.c, r.s) for r in ordered_scan(
        df, ["k", "k2"], ["o"], [Scan("c", "count"), Scan("s", "sum", "v")],
        num_partitions=13, rows_per_bucket=100).collect()}
    seen = {}
    for k, k2, o, v in sorted(rows, key=lambda r: r[2]):
        c, s = seen.get((k, k2), (0, 0))
        seen[(k, k2)] = (c + 1, s + v)
        assert got[o] == seen[(k, k2)]


def test_large_nullable_numbers_stay_exact(spark):
    rows = [(i, 2 ** 53 + 1 if i % 2 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "o long, big long")
    got = ordered_scan(df, [], ["o"], [Scan("n", "count")], num_partitions=3).orderBy("o")
    assert [(r.o, r.big) for r in got.collect()] == rows


def test_running_best_rows_are_the_earliest(spark):
    values = [None, 3, 5, 3, 5, 1, None, 1]
    df = spark.createDataFrame(list(enumerate(values)), "o long, v int")
    scans = [Scan("hi", "argmax", "v", payload=("o",)), Scan("lo", "argmin", "v", payload=("o",))]
    for buckets in (1, 5):
        got = ordered_scan(df, [], ["o"], scans, num_partitions=buckets).orderBy("o").collect()
        assert [r.hi_o for r in got] == [None, 1, 2, 2, 2, 2, 2, 2]
        assert [r.lo_o for r in got] == [None, 1, 1, 1, 1, 5, 5, 5]
