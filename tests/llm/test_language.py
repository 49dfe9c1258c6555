"""Language identification on small made-up rows: held-out accuracy, odd texts and long texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventide.llm import language

# made-up languages: words of different syllables
SYLLABLES = {"aa": ["ka", "mo", "ti", "ré"], "bb": ["str", "ung", "ach", "ö"], "cc": ["您", "好", "世", "界"]}


def text(pick: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(1)
    rows = [(i, text(pick, lang, 1 + i % 30), lang, "clash") for i, lang in enumerate(pick.choices(["aa"] * 8 + ["bb", "cc"], k=400))]
    odd = [(1000, None, "aa", "x"), (1001, "", "bb", "x"), (1002, "12 + 3 = 15!\n", None, "x"), (1003, text(pick, "bb", 3).upper(), None, "x"),
           (None, text(pick, "cc", 4), None, "x"), (7, text(pick, "aa", 9), "aa", "x"), (1004, text(pick, "aa", 60_000) + "!" * 9 + text(pick, "aa", 60_000), None, "x")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, key string")


def test_held_out_texts_and_odd_ones(docs):
    truth = {(r.doc_id, r.text): r.lang for r in docs.collect()}
    found = language.identified(docs).collect()
    assert len(found) == len(truth)
    of = {r.doc_id: r for r in found}
    held = [r for r in found if r.held_out and r.doc_id < 1000]
    known = {i: lang for (i, _), lang in truth.items() if i != 7}
    assert len(held) > 50 and all(r.lang_pred == known[r.doc_id] for r in held if r.doc_id != 7)
    assert [of[i].lang_pred for i in (1000, 1001, 1002, 1003, None, 1004)] == ["und", "und", "und", "bb", "cc", "aa"]
    assert all(0 <= r.score <= 1 for r in found) and of[1002].score == 0 and of[1004].score > 0.99


def test_other_languages_labels_and_no_labels(docs):
    one = language.identified(docs.where("lang = 'aa'"))
    assert {r.lang_pred for r in one.collect()} == {"aa", "und"}
    assert {r.lang_pred for r in language.identified(docs.selectExpr("doc_id", "text", "string(null) AS lang")).collect()} == {"und"}
    assert language.identified(docs.limit(0)).count() == 0


def test_fewer_training_rows_suffice(docs):
    found = {r.doc_id: r.lang_pred for r in language.identified(docs, rows_per_language=30).where("held_out").collect()}
    truth = {r.doc_id: r.lang for r in docs.where("doc_id < 1000 and doc_id <> 7").collect()}
    assert sum(found[i] == lang for i, lang in truth.items() if i in found) >= 0.95 * sum(i in found for i in truth)


def test_blocks_do_not_change_what_is_counted(monkeypatch):
    pick = random.Random(2)
    texts = [text(pick, "aa", n) for n in (0, 1, 400, 3)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    starts = np.append(0, np.cumsum([len(t.encode()) for t in texts]))

    def counts():
        total = np.zeros((len(texts), language.BUCKETS + 1), int)
        for first, where, found, _ in language.blocks(data, starts):
            of = first + np.searchsorted(where, np.arange(len(found)), side="right") - 1
            np.add.at(total, (of, found), 1)
        return total[:, :-1]

    whole = counts()
    assert whole[0].sum() == 0 and whole[1].sum() == sum(len(texts[1]) + k for k in (0, 1, 0))
    for block in (5, 64):
        monkeypatch.setattr(language, "BLOCK", block)
        assert np.array_equal(counts(), whole)
