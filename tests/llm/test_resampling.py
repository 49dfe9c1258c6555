"""Importance resampling against a plain version, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np

from eventide.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i: i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % resampling.BUCKETS for r in runs]


def test_features_are_the_same_in_pieces(monkeypatch):
    texts = ["", "one", "ÉTÉ d'été — 3rd_place\x7f ok", "A b" * 40, "中文 words, and\tmore" * 9, "x" * 500]
    for piece in (1, 7, 1 << 20):
        monkeypatch.setattr(resampling, "PIECE_BYTES", piece)
        for text in texts:
            parts = list(resampling.features(text.encode()))
            n, runs = plain_features(text)
            assert sum(k for k, _ in parts) == n
            assert sorted(b for _, found in parts for b in found) == sorted(runs)


def test_weights_and_draw_equal_a_plain_version(spark):
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdé1", k=4)) for _ in range(40)]
    rows = [(i, " ".join(pick.choices(vocabulary[: 10 + i % 30], k=pick.randrange(60))), "clash") for i in range(300)]
    rows += [(300, None, "x"), (301, "", "x"), (302, "?! ...", "x")]
    target = [(k, " ".join(pick.choices(vocabulary[:8], k=30)), 1) for k in range(9)] + [(9, None, 1)]
    docs, wanted = spark.createDataFrame(rows, "doc_id long, text string, rank string"), spark.createDataFrame(target, "item long, text string, doc_id int")

    s, t = (sum(np.bincount(plain_features(r[1])[1], minlength=resampling.BUCKETS) for r in some) for some in (rows, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.sum() + 10000) / ((s[b] + 1) * (t.sum() + 10000)))) for b in range(10000)]
    expected, long_enough = {}, []
    for i, text, _ in rows:
        n, runs = plain_features(text)
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if n >= 20:
            long_enough.append(i)
    long_enough.sort(key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(long_enough[: 10 * len(long_enough) // 100], 1):
        expected[i][3] = rank
    found = resampling.resample(docs, wanted, percent=10).collect()
    assert {r[0]: list(r[1:]) for r in found} == expected


def test_missing_ids_copies_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    found = resampling.resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == 4
