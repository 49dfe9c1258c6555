"""A file sink for streams that starts a new file by size, age or idle time.

``rolling_files`` is a Python data source for ``writeStream``. Tasks write part files under names
of their own; once all tasks of a micro-batch are done, one small commit file names the batch's
parts. Readers only take parts that a commit names, so they see finished files only, and those of
a failed attempt never count. A replayed batch replaces its commit and thus its rows.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage

from eventide.streaming.jobs import ACTIVITY_SCHEMA, _run, read_folder


def rolled(rows: Iterable[Any], size: Callable[[Any], int], most_bytes: int, most_age_s: float, most_idle_s: float,
           clock: Callable[[], float] = time.monotonic) -> Iterator[list[Any]]:
    """Cut rows into parts.

    A part takes no further row once it holds more than ``most_bytes``, ``most_age_s`` after its first
    row or ``most_idle_s`` after its latest one.
    """
    part: list[Any] = []
    held, opened, latest = 0, 0.0, 0.0
    for row in rows:
        now = clock()
        if part and (held > most_bytes or now - opened >= most_age_s or now - latest >= most_idle_s):
            yield part
            part, held = [], 0
        if not part:
            opened = now
        part.append(row)
        held, latest = held + size(row), now
    if part:
        yield part


@dataclass
class Parts(WriterCommitMessage):
    names: list[str]


class RollingWriter(DataSourceStreamWriter):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.most_bytes = int(options.get("maxBytes", 5120))
        self.most_age_s = float(options.get("maxAgeSeconds", 10))
        self.most_idle_s = float(options.get("maxIdleSeconds", 5))

    def _target(self, folder: str) -> tuple[fs.FileSystem, str]:
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{path}/{folder}", recursive=True)
        return system, f"{path}/{folder}"

    def write(self, iterator: Iterator[Any]) -> Parts:
        """Rows are ``record``, a line of JSON, and ``n_bytes``, what it counts towards a part's size."""
        system, folder = self._target("parts")
        names = []
        for part in rolled(iterator, lambda row: row["n_bytes"], self.most_bytes, self.most_age_s, self.most_idle_s):
            names.append(f"part-{uuid.uuid4().hex}.json")
            with system.open_output_stream(f"{folder}/{names[-1]}") as file:
                file.write("".join(row["record"] + "\n" for row in part).encode())
        return Parts(names)

    def commit(self, messages: list, batchId: int) -> None:
        system, folder = self._target("commits")
        names = [{"name": name} for m in messages if m for name in m.names]
        with system.open_output_stream(f"{folder}/_{batchId}") as file:
            file.write("".join(json.dumps(n) + "\n" for n in names).encode())
        system.move(f"{folder}/_{batchId}", f"{folder}/{batchId:012d}.json")

    def abort(self, messages: list, batchId: int) -> None:
        """Nothing to undo: parts without a commit are never read."""


class RollingFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rolling_files"

    def streamWriter(self, schema, overwrite: bool) -> RollingWriter:
        return RollingWriter(dict(self.options))


def run_archive(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str, max_bytes: int = 5120,
                max_age_s: float = 10, max_idle_s: float = 5, timeout_s: float | None = None) -> None:
    """Archive activity lines, readable or not, in small files."""
    spark.dataSource.register(RollingFiles)
    rows = read_folder(spark, source_dir, ACTIVITY_SCHEMA).select(
        F.octet_length("line").alias("n_bytes"), F.to_json(F.struct("seq", F.unix_micros("received_at").alias("received_us"), "line")).alias("record"))
    q = (rows.writeStream.format("rolling_files").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
         .option("maxBytes", str(max_bytes)).option("maxAgeSeconds", str(max_age_s)).option("maxIdleSeconds", str(max_idle_s))
         .trigger(availableNow=True).start())
    _run(q, timeout_s)


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every archived line as it was, with the file that holds it."""
    rows = spark.read.schema("seq BIGINT, received_us BIGINT, line STRING").json(f"{out_dir}/parts")
    done = spark.read.schema("name STRING").json(f"{out_dir}/commits")
    return rows.select("seq", F.timestamp_micros("received_us").alias("received_at"), "line", F.col("_metadata.file_name").alias("part")).join(
        done, F.col("part") == F.col("name"), "left_semi")
