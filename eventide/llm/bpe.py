"""Byte-pair encoding by merge rank, and its inverse."""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import table

#: A coder remembers the ids of so many words; then it starts afresh.
REMEMBERED_WORDS = 300_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other values get the letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordCoder:
    """Encoder and decoder for a tokenizer file with word ends (lower case, white space dropped)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.known: dict[str, list[int]] = {}

    def merged(self, word: str) -> list[int]:
        """The ids of one word.

        Its symbols form a doubly linked list. A heap holds the neighbours that can merge, by rank and
        place; an entry whose symbols have changed since it was pushed is stale and skipped.
        """
        letters = [self.letters[b] for b in word.encode("utf-8")]
        letters[-1] += self.end
        symbols = [self.ids[x] for x in letters]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(merge[0], i, pair, merge[1]) for i, pair in enumerate(zip(symbols, symbols[1:])) if (merge := self.merges.get(pair))]
        heapq.heapify(heap)
        while heap:
            _, i, pair, new = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = new, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and (right := after[left]) >= 0 and (merge := self.merges.get((symbols[left], symbols[right]))):
                    heapq.heappush(heap, (merge[0], left, (symbols[left], symbols[right]), merge[1]))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens become their ids."""
        out: list[int] = []
        known = self.known
        for part in self.cut.split(text):
            if part in self.special:
                out.append(self.special[part])
                continue
            # Lower case goes letter by letter, so a sigma that ends a word stays a plain one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(part):
                ids = known.get(word)
                if ids is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    ids = self.merged(word)
                    if len(word) <= 64:
                        known[word] = ids
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined by a space: the file names no decoder of its own."""
        return " ".join([self.strings[i] for i in ids])


@lru_cache(1)
def coder_for(path: str) -> WordCoder:
    """A Python worker keeps its coder, and the words it remembers, from task to task."""
    return WordCoder(path)


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns per row ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers in one binary value, the
    form in which token files are stored) and ``decoded``. ``tokenizer`` is the path of the tokenizer file
    on every machine. Null and empty texts give empty values; ids of documents may repeat or be null,
    as every row stands alone. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [coder.encode(t or "") for t in part.column(1).to_pylist()]
                packed = pa.array([np.array(x, "<u4").tobytes() for x in ids], pa.binary())
                yield pa.record_batch([part.column(0), packed, pa.array(map(coder.decode, ids), pa.string())], names=["doc_id", "ids", "decoded"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, ids binary, decoded string")


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids per row of ``encode`` and digests of the ids and the decoded text."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of its tokens and digests of the ids and of the text decoded from them."""
    return encoded_digests(encode(table(spark, data_dir, "documents"), word_tokenizer()))
