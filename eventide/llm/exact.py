"""Exact duplicates by Grace hashing: partition to spill files until a table of whole contents fits."""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import stored, table

#: A table takes contents of so many bytes; records whose content it lacks then go to spill files.
TABLE_BYTES = 32 << 20
FAN_OUT = 16


class ContentTable:
    """Open-addressing hash table from whole contents to a number each, with linear probing."""

    def __init__(self) -> None:
        self.slots = np.full(1 << 10, -1, np.int64)
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.bytes = 0

    def find(self, content: bytes, code: int) -> tuple[int, int]:
        """The number of ``content`` (-1 if it is not there) and the slot where it is or belongs."""
        last = len(self.slots) - 1
        at = code & last
        while (number := int(self.slots[at])) >= 0:
            if self.hashes[number] == code and self.contents[number] == content:
                return number, at
            at = (at + 1) & last
        return -1, at

    def add(self, content: bytes, code: int, slot: int) -> int:
        self.slots[slot] = number = len(self.contents)
        self.hashes.append(code)
        self.contents.append(content)
        self.bytes += len(content) + 100
        if 2 * len(self.contents) > len(self.slots):
            self.slots = np.full(4 * len(self.slots), -1, np.int64)
            last = len(self.slots) - 1
            for i, code in enumerate(self.hashes):
                at = code & last
                while self.slots[at] >= 0:
                    at = (at + 1) & last
                self.slots[at] = i
        return number


def grouped(records: Iterable[tuple[bytes, Any]], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[tuple[list[bytes], list[int], list[Any]]]:
    """Group ``(content, value)`` records by content: yields the contents of a table and, per record, number and value.

    Records stream through one table. Once it is full, those with a new content go to one of several spill
    files by the next bits of their hash, and each file is grouped in the same way. Every pass settles at
    least the contents of its table, so it ends for any input, equal hashes included.
    """
    held, numbers, values = ContentTable(), [], []
    with tempfile.TemporaryDirectory(prefix="contents-") as folder:
        files: dict[int, Any] = {}
        for content, value in records:
            code = xxhash.xxh3_64_intdigest(content)
            number, slot = held.find(content, code)
            if number < 0:
                if held.bytes >= table_bytes:
                    part = code >> (60 - 4 * (level % 15)) & (FAN_OUT - 1)
                    if part not in files:
                        files[part] = open(os.path.join(folder, str(part)), "wb")
                    pickle.dump((content, value), files[part], protocol=5)
                    continue
                number = held.add(content, code, slot)
            numbers.append(number)
            values.append(value)
        yield held.contents, numbers, values
        del held, numbers, values
        for part, file in files.items():
            file.close()
            yield from grouped(_spilled(file.name), table_bytes, level + 1)


def _spilled(path: str) -> Iterator[tuple[bytes, Any]]:
    with open(path, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Find rows with identical texts; of each group the row with the largest id stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``, ``kept``
    and ``text_sha256``. Null counts as empty. A null id ranks below all others; of rows that are equal in id
    and text exactly one is kept. Ids must be integers; other columns are ignored.

    Each task first groups its own rows, so of any text at most one copy per task is sent on. A second pass
    groups these by content, and its decisions return to the rows of each task by group number. Thus a text
    that a third of all rows share costs no task more than a row from each other task.
    """
    low = -(2 ** 63)
    rows = docs.select(F.coalesce(docs[doc_id].cast("long"), F.lit(low)).alias("id"), F.coalesce(docs[text].cast("string"), F.lit("")).cast("binary").alias("text"))

    def own_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first = TaskContext.get().partitionId(), 0
        records = ((t, i) for b in batches for i, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for contents, numbers, ids in grouped(records, table_bytes):
            if not ids:
                continue
            of, ids = np.array(numbers), np.array(ids, np.int64)
            order = np.lexsort((ids, of))
            best = _last_of_each(of[order], order)
            kept = np.zeros(len(ids), bool)
            kept[best] = True
            for at in range(0, len(ids), 50_000):
                part = slice(at, at + 50_000)
                yield rows_of(task, first + of[part], ids[part], kept=kept[part])
            sizes, groups = np.bincount(of), np.arange(len(contents))
            for at in range(0, len(contents), 1000):
                part = slice(at, at + 1000)
                yield rows_of(task, first + groups[part], ids[best][part], size=sizes[part], text=contents[part])
            first += len(contents)

    def rows_of(task: int, number: np.ndarray, ids: np.ndarray, kept=None, size=None, text=None) -> pa.RecordBatch:
        n = len(number)
        return pa.record_batch([
            pa.array(np.full(n, task, np.int32)), pa.array(number, pa.int64()), pa.array(ids, pa.int64()),
            pa.nulls(n, pa.bool_()) if kept is None else pa.array(kept), pa.nulls(n, pa.int64()) if size is None else pa.array(size, pa.int64()),
            pa.nulls(n, pa.binary()) if text is None else pa.array(text, pa.binary())], names=["task", "number", "id", "kept", "size", "text"])

    local = stored(rows.mapInArrow(own_groups, "task int, number long, id long, kept boolean, size long, text binary"), "own-groups")

    def all_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((t, row) for b in batches for t, *row in zip(*(c.to_pylist() for c in b.columns)))
        for contents, numbers, values in grouped(records, table_bytes):
            if not values:
                continue
            of = np.array(numbers)
            ids, task, number, size = np.array(values, np.int64).T
            order = np.lexsort((number, task, ids, of))
            best = _last_of_each(of[order], order)
            total = np.zeros(len(contents), np.int64)
            np.add.at(total, of, size)
            holds = np.zeros(len(ids), bool)
            holds[best] = True
            digests = np.array([hashlib.sha256(c).hexdigest() for c in contents], object)
            yield pa.record_batch([pa.array(task, pa.int32()), number, ids[best][of], total[of], holds, pa.array(digests[of], pa.string())],
                                  names=["task", "number", "keep_id", "group_size", "holds", "text_sha256"])

    texts = local.where("size is not null").select("text", "id", "task", "number", "size").repartition(F.xxhash64("text"))
    decided = texts.mapInArrow(all_groups, "task int, number long, keep_id long, group_size long, holds boolean, text_sha256 string")
    members = local.where("kept is not null").select("task", "number", "id", "kept")
    return members.join(decided, ["task", "number"]).select(
        F.nullif("id", F.lit(low)).alias("doc_id"), F.nullif("keep_id", F.lit(low)).alias("keep_id"), "group_size",
        (F.col("kept") & F.col("holds")).alias("kept"), "text_sha256")


def _last_of_each(groups: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Of rows sorted by group, the last one of each group."""
    return order[np.append(np.flatnonzero(np.diff(groups)), len(order) - 1)]


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which document with the same text stays, and how many there are."""
    return duplicates(table(spark, data_dir, "documents"))
