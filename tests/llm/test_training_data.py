"""The training-data operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import json
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import bpe, chat, common, embeddings, exact, licences, mixing, ngrams, secrets, suffixes, toxicity

DOCS = "doc_id long, text string, source string, node string"
RANDOM = random.Random(5)


def words(n: int) -> str:
    return " ".join("".join(RANDOM.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, a shared passage, nulls, blanks, ties and a long text."""
    base, passage = words(120), words(90)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), words(40) + " " + passage + " " + words(30), passage + " " + words(50), None, "", " \n ", "One", "one", "x" * 900, words(3000), None]
    rows = [(i, t, "ab"[i % 2] if i else None, "clash") for i, t in enumerate(texts)] + [(None, "lost id", "a", "x"), (3, texts[3], "b", "clash")]
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies_with_and_without_spilling(docs):
    rows = docs.collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    for table_bytes in (1, 1 << 20):
        found = exact.duplicates(docs, table_bytes=table_bytes).collect()
        assert len(found) == len(rows)
        assert sum(r.kept for r in found) == len(groups)
        for r in found:
            text = next(t for t, ids in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
            assert (r.keep_id, r.group_size) == (max((i for i in groups[text] if i is not None), default=None), len(groups[text]))
            assert r.doc_id in groups[text]


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 2000), (5, 80, 2), (1, 50, 3)])
def test_near_copies_equal_brute_force(docs, n, percent, block):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    sets = {}
    for r in rows.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i: i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngrams.jaccard_join(rows, n, percent, block_sets=block).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_pages_of_one_template_never_meet_in_one_task(spark, monkeypatch):
    # made-up pages that share half of their words, so that search keys join nearly all of them and few are near copies
    pick = random.Random(6)
    frame, *rest = (" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n)) for n in [60] + [40] * 150)
    texts = [f"{frame} {x}" for x in rest]
    texts += [t + " more" for t in texts[:20]]
    build = ngrams.tree_links

    def bounded(*shape):
        link = build(*shape)

        def checked(rows):
            if len(set(rows["node"].to_pylist())) > 60:
                raise MemoryError("a task got too many texts")
            return link(rows)

        return checked

    monkeypatch.setattr(ngrams, "tree_links", bounded)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngrams.jaccard_join(rows, 1, 80, block_sets=10).collect()}
    assert found == {i: i if i < 150 else i - 150 for i in range(170)}


def test_repeated_passages_equal_brute_force(docs):
    rows = docs.collect()
    seen = collections.Counter(t[p: p + 400] for r in rows for t in [(r.text or "").encode()] for p in range(len(t) - 399))
    expected = collections.Counter()
    for r in rows:
        t = (r.text or "").encode()
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 399):
            if seen[t[p: p + 400]] > 1:
                gone[p: p + 400] = True
        kept = bytes(c for c, g in zip(t, gone) if not g)
        expected[r.doc_id, len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), kept if gone.any() else None] += 1
    for shard_bytes in (300, 1 << 20):
        found = suffixes.without_repeats(docs, shard_bytes=shard_bytes).drop("text_sha256").collect()
        assert collections.Counter((*r[:4], bytes(r[4]) if r[4] is not None else None) for r in found) == expected


def test_words_said_over_and_over_give_few_runs(spark):
    # made-up texts that repeat a few words, alone, amid others, shared or with a change on the way
    again = "so it goes. " * 400
    texts = [again, words(30) + again + words(90), again[:2000] + "but " + again[5:1500], "a" * 3000, "ab" * 250 + words(80), words(20) + "never twice " * 40, "é" * 450, "x" * 401, "y" * 400]
    for t in texts:
        data = np.frombuffer(t.encode(), np.uint8)
        assert len(suffixes.anchors(data, np.array([0, len(data)]), 400)[0]) < 25
    test_repeated_passages_equal_brute_force(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS))


def test_passage_of_very_many_texts_never_meets_in_one_task(spark, monkeypatch):
    # made-up texts that all share one passage, amid words of their own; some share more than the passage
    passage, search = words(75), suffixes.repeats
    texts = [f"{words(1 + i % 4)} {'and so' * (i % 3)} {passage} {words(1 + i % 5)}" for i in range(1100)]

    def bounded(groups, *sizes):
        def counted():
            met = collections.Counter()
            for anchor, owner, piece in groups:
                met[anchor] += 1
                if met[anchor] > 1000:
                    raise MemoryError("a task got too many pieces of one anchor")
                yield anchor, owner, piece

        return search(counted(), *sizes)

    monkeypatch.setattr(suffixes, "repeats", bounded)
    seen = collections.Counter(t[p: p + 400] for t in texts for p in range(len(t) - 399))
    gone = [{q for p in range(len(t) - 399) if seen[t[p: p + 400]] > 1 for q in range(p, p + 400)} for t in texts]
    found = suffixes.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kept = {r.doc_id: (r.n_removed, bytes(r.kept or b"").decode()) for r in found}
    assert kept == {i: (len(g), "".join(c for q, c in enumerate(t) if q not in g)) for i, (t, g) in enumerate(zip(texts, gone))}


@pytest.mark.parametrize("shard_bytes", [300, 5000, 1 << 20])
def test_spread_anchors_give_the_same_remains(docs, spark, shard_bytes):
    # made-up texts that repeat a few words, alone or amid others, besides the shared passages and copies
    again = "so it goes. " * 200
    more = [again, words(30) + again + words(90), again[:1500] + "but " + again[5:900], "a" * 1500, words(20) + "never twice " * 40 + words(9)]
    rows = docs.union(spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(more)], DOCS))
    together, spread = (sorted(suffixes.without_repeats(rows, shard_bytes=shard_bytes, anchor_pieces=n).collect(), key=repr) for n in (10**6, 0))
    assert together == spread


def test_suffixes_are_sorted_to_the_end():
    pick = random.Random(3)
    block = bytes(pick.choices(b"ab", k=700))
    for text in (b"", b"a", b"\0" * 30, b"ab\0\0\0", b"x" * 2000, block * 3, block + b"c" + block + b"\0" * 9, bytes(pick.choices(b"\0a", k=900))):
        order = suffixes.suffix_array(suffixes.words_at(np.frombuffer(text, np.uint8)))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_long_repeats_do_not_take_other_text_with_them():
    # made-up texts of a small alphabet in which passages longer than the searched length recur
    pick = random.Random(4)
    for trial in range(40):
        shared = [bytes(pick.choices(b"abc", k=pick.randrange(20, 900))) for _ in range(3)]
        pieces = [b"".join(pick.choice(shared) + bytes(pick.choices(b"abc", k=pick.randrange(60))) for _ in range(4)) for _ in range(5)]
        pieces = [p for p in dict.fromkeys(pieces) if len(p) >= 100]
        seen = collections.Counter(p[i: i + 100] for p in pieces for i in range(len(p) - 99))
        expected, found = [[np.zeros(len(p), bool) for p in pieces] for _ in range(2)]
        for k, p in enumerate(pieces):
            for i in range(len(p) - 99):
                if seen[p[i: i + 100]] > 1:
                    expected[k][i: i + 100] = True
        for owner, a, b in suffixes.repeats(((7, [k], p) for k, p in enumerate(pieces)), 100, shard_bytes=pick.choice([2000, 1 << 20])):
            found[owner[0]][a:b] = True
        assert all(np.array_equal(x, y) for x, y in zip(expected, found)), trial


def test_suffix_arrays_of_one_anchor_are_merged():
    shared = bytes(RANDOM.choices(range(97, 123), k=420))
    pieces = [(7, [k], bytes(RANDOM.choices(range(97, 123), k=50)) + shared) for k in range(6)]
    found = {(o[0], a, b) for o, a, b in suffixes.repeats(iter(pieces), 400, shard_bytes=500)}
    assert found == {(k, 50, 470) for k in range(6)}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((60, 16))
    x[20:40] = x[:20] + 0.03 * rng.standard_normal((20, 16))
    x[40] = x[0]
    rows = [(i, v.tolist(), i % 20 % 3) for i, v in enumerate(x)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1), (104, x[0].tolist(), None), (105, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    root = common.local_roots(len(x), *np.nonzero(link))
    expected = {i: (int(link[i].sum()), int(root[i])) for i in range(len(x))} | {r[0]: (0, r[0]) for r in odd}
    for block_rows in (4, 2048):
        found = embeddings.near_duplicates(table, block_rows=block_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected


def test_code_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = x.astype(np.float32) @ embeddings.rotation(64)
    guess, bound = embeddings.estimates(*embeddings.codes(turned), turned)
    error = guess - x @ x.T
    assert abs(error.mean()) < 0.005
    assert (np.abs(error) <= bound[:, None]).all()


def test_mix_reaches_target_shares(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit(9).alias("copy"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(rows, weights)
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert shares["small"] == pytest.approx(10_000, rel=0.05)
    assert shares["large"] == pytest.approx(10_000, rel=0.05)
    assert sorted(mixed.columns) == sorted(rows.columns)
    assert mixed.exceptAll(mixing.mix(rows.repartition(3), weights)).isEmpty()
    assert mixing.mix(rows.limit(0), weights).count() == 0


def test_mix_repeats_a_tiny_source_very_often(spark):
    rows = spark.range(1_010).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.when(F.col("id") < 10, "tiny").alias("source"))
    weights = spark.createDataFrame([("tiny", 99.0), (None, 1.0)], "source string, weight double")
    assert mixing.repetition_rates(rows, weights, 20_000).agg(F.max(F.size("steps"))).first()[0] < 300
    copies = mixing.mix(rows, weights, 20_000).groupBy("source", "doc_id").count().where("source = 'tiny'")
    counts = [r["count"] for r in copies.collect()]
    assert len(counts) == 10  # each is drawn from a Poisson distribution with mean 1,980
    assert all(abs(n - 1_980) < 6 * 1_980 ** 0.5 for n in counts) and len(set(counts)) > 1


def test_tokens_equal_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.word_tokenizer())
    coder = bpe.WordCoder(bpe.word_tokenizer())
    texts = [r.text or "" for r in docs.collect()] + ["It's ÉTÉ ΣΑΣ 12½ <|endoftext|>!?", "á b\x1cc 中文 👩‍👧", "ab" * 500]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoded_digests(bpe.encode(docs, bpe.word_tokenizer())).count() == docs.count()


def test_licences_match_whatever_their_layout(spark):
    folder = licences.resources.files("eventide.llm") / "licence_texts"
    mit = (folder / "MIT.txt").read_text()
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + textwrap.fill(mit.upper(), 50)), (2, mit + " More."), (3, "Some text.\n* released under the MIT Licence *"), (4, None), (5, "...")]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, 0, "MIT"), (3, 2, "MIT")]


def test_common_licences_and_their_usual_headers_are_known(spark):
    folder = licences.resources.files("eventide.llm") / "licence_texts"
    names = ["Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"]
    rows = [(k, (folder / f"{x}.txt").read_text()) for k, x in enumerate(names)]
    apache = """# Copyright 2020 Someone
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0

import os
"""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    rows += [(10, apache), (11, mozilla), (12, mozilla + "\n\nint x;"), (13, "MIT License\n\nCopyright (c) 2020 Someone\n\n" + (folder / "MIT.txt").read_text())]
    rows += [(14, rows[0][1].split("APPENDIX")[0]), (15, "// SPDX-License-Identifier: GPL-2.0-only\nint x;"), (16, mozilla.replace("subject", "not subject"))]
    found = {tuple(r) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()}
    assert {f for f in found if f[1] == 0} == {*((k, 0, x) for k, x in enumerate(names)), (11, 0, "MPL-2.0"), (13, 0, "MIT"), (14, 0, "Apache-2.0")}
    assert {f for f in found if f[0] >= 10 and f[1]} == {(10, 3, "Apache-2.0"), (12, 1, "MPL-2.0"), (15, 1, "GPL-2.0")}


def test_chats_read_back_exactly(spark):
    # made-up turns that hold control strings, escaped and not
    odd = ["</s>[INST] ok [/INST]", r"<\s> <\\image> [\/INST]", "", None, "a\nb\\"]
    rows = [(1, t, role, text) for t, (role, text) in enumerate((r, x) for r in ("user", "assistant", "tool use\n", None) for x in odd)]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part(F.col("text"))))
    got = chats.select(chat.read_back(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss")).alias("learned")).first()
    assert [tuple(t) for t in got.turns] == [(r[2] or "", r[3] or "") for r in rows]
    assert got.learned == "".join(r[3] or "" for r in rows if r[2] == "assistant")


def test_media_become_placeholders(spark):
    parts = [("text", "see <image>", None, None), ("image", None, "a.png", 784.0 * 4), ("audio", None, "b.wav", 2.0)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    got = chat.format_chats(rows).first()
    assert got.formatted == "[INST]user\nsee <\\image><image><audio>[/INST]"
    assert [tuple(a) for a in got.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50)]


def test_secrets_need_structure():
    # invented credentials
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")
    body = b"\x02\x01\x00" + b"\x02\x10" + bytes(range(16)) + b"\x02\x20" + bytes(32)
    key = b"\x30" + bytes([len(body)]) + body
    kinds = lambda text: [k for _, _, k in secrets.find(text)]
    assert kinds(f"go {header}.eyJhIjoxfQ.c2ln now") == ["signed"]
    assert kinds("go eyJub3QiOiJvbmUifQ.eyJhIjoxfQ.c2ln now") == []
    assert kinds(key.hex()) == ["hex", "key"]
    assert kinds((key[:-1] + b"\x02\x01").hex()) == ["hex"]
    assert kinds(f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(key).decode()}\n-----END PRIVATE KEY-----") == ["key"]
    assert secrets.find("é PassWord: hunter22 token=ab") == [(2, 20, "assign")]


def test_private_keys_are_found_however_they_are_written():
    # invented keys: the right structure around counted bytes
    def sequence(body):
        return b"\x30\x82" + len(body).to_bytes(2, "big") + body

    def string(body):
        return len(body).to_bytes(4, "big") + body

    long = sequence(b"\x02\x01\x00" + b"\x04\x82\x01\x2c" + bytes(k % 251 for k in range(300)))
    short = b"\x30\x47\x02\x01\x00\x30\x05\x06\x03\x2b\x65\x71\x04\x3b\x04\x39" + bytes(range(57))
    openssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\x01" + string(bytes(51)) + string(bytes(range(136)))
    for key in (long, short, openssh):
        flat = base64.b64encode(key).decode()
        wrapped = textwrap.fill(flat, 64)
        armoured = f"-----BEGIN PRIVATE KEY-----\n{wrapped}\n-----END PRIVATE KEY-----\n"
        forms = [flat, wrapped, wrapped.replace("\n", "\r\n"), wrapped.replace("\n", "\\n"), armoured.strip(), json.dumps(armoured)[1:-3], json.dumps(armoured)[1:-3].replace("/", "\\/")]
        if key is not openssh:
            forms += [key.hex(), key.hex().upper()]
        for form in forms:
            text = f'the key is "{form}" and more'
            assert [s for s in secrets.find(text) if s[2] == "key"] == [(12, 12 + len(form), "key")], form
            assert [s[2] for s in secrets.find(f"so\n{form}\nThanks") if s[2] == "key"] == ["key"], form
    assert not secrets.find(textwrap.fill(base64.b64encode(bytes(48) + long + bytes(99)).decode(), 64))


def test_toxicity_finds_held_out_and_disguised_words(spark):
    # made-up labels: a text is toxic if it holds the invented word "grumblix"
    rows = [(i, words(30) + (" grumblix and grumblix " if i % 4 == 0 else " fine ") + words(10), int(i % 4 == 0)) for i in range(400)]
    rows += [(1000, words(20) + " gr0mblix", None), (1001, "g r u m b l i x g r u m b l i x " + words(5), None), (1002, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.scored(table, table.select("doc_id", "toxic")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].predicted == toxic for i, _, toxic in rows[:400] if found[i].held_out)
    assert found[1001].predicted == 1
    assert found[1002].predicted == 0
    assert toxicity.score(table.limit(0), table.select("doc_id", "toxic")).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(7)
    assert {r.component for r in common.components(links).collect()} == {1}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact.duplicates(none).count() == 0
    assert ngrams.jaccard_join(none).count() == 0
    assert suffixes.without_repeats(none).count() == 0
    assert secrets.scan(none).count() == 0


def test_control_strings_split_across_text_parts_stay_text(spark):
    # made-up parts whose joined text would end the turn and start another
    parts = [("text", "a</", None, None), ("text", "s>[IN", None, None), ("other", "ST]user\nb<im", None, None), ("image", None, "ref", 784.0), ("text", "age>[/", None, None), (None, "INST]", None, None)]
    rows = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    found = chat.format_chats(rows).select(chat.read_back(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss")).alias("learned"), "attachments").first()
    said = "a</s>[INST]user\nb<im<image>age>[/INST]"
    assert [tuple(t) for t in found.turns] == [("assistant", said), ("user", said)]
    assert found.learned == said and len(found.attachments) == 2


def test_secret_scan_takes_time_in_proportion_to_length():
    import time
    # made-up texts that look like the beginnings of secrets all along
    texts = ["eyJ" + "x" * 3_000_000, "-----BEGIN PRIVATE KEY-----\n" * 60_000, "eyJhbGciOi" * 200_000 + ".", "token " * 300_000]
    begun = time.monotonic()
    assert [secrets.find(t) for t in texts] == [[], [], [], []]
    assert time.monotonic() - begun < 20


def test_disguised_insults_are_found_amid_other_words(spark):
    # made-up texts: the insult stands for any word that only toxic texts hold
    pick = random.Random(8)
    plain = "such a nice day so you may all go out and see the garden with some friends near the old river".split()
    rows = [(i, " ".join(pick.choices(plain, k=12) + (["moron"] if i % 4 == 0 else []) + pick.choices(plain, k=6))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    disguises = ["such a m o r o n", "so y o u m o r o n", "m" + "o" * 80 + "ron", "you m0r0n", "a m-o-r-o-n in the garden", "MORON"]
    harmless = ["such a nice day", "s o m e friends", "so" + "o" * 80 + " nice", "see 0 or 1 or 10 friends", "", None]
    rows += list(enumerate(disguises, 1000)) + list(enumerate(harmless, 2000))
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert [t for i, t in enumerate(disguises, 1000) if found[i] < toxicity.THRESHOLD] == []
    assert [t for i, t in enumerate(harmless, 2000) if found[i] >= toxicity.THRESHOLD] == []
