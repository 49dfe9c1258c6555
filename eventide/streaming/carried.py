"""State of ``foreachBatch`` jobs as typed tables that are carried from batch to batch.

A job reads what earlier batches left, works out the new state with ordinary joins,
aggregates and windows, and writes it under the batch's id. Thus a key that holds most
of a batch is spread over tasks as in any batch job, which state kept per key does not allow.
A batch that is replayed after a failure reads the same state and overwrites its own results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.spans import merged, outside
from eventide.sources import versions
from eventide.streaming.jobs import _latest_before, _run

#: Offsets are merged and looked up in stretches of 2 ** 14.
OFFSET_BITS = 14
RECORD = ["topic", "topic_partition"]


class CarriedTables:
    """Tables ``{folder}/{name}/batch_id=<n>``."""

    def __init__(self, folder: str):
        self.folder = folder
        self.own: dict[str, list[str]] = {}

    def before(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """The table as the latest batch before ``batch_id`` left it; None if there was none."""
        path = _latest_before(spark, f"{self.folder}/{name}", batch_id)
        return spark.read.parquet(path) if path else None

    def latest(self, spark: SparkSession, name: str) -> DataFrame | None:
        return self.before(spark, name, 1 << 62)

    def write(self, table: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Store a batch's rows and read them back."""
        path = f"{self.folder}/{name}/batch_id={batch_id:012d}"
        table.write.mode("overwrite").parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)

    def replace(self, table: DataFrame, name: str, batch_id: int) -> DataFrame:
        """``write`` for state: of the versions that this run wrote, only the last two stay.

        The one before the present batch is what a replay of it needs.
        """
        new = self.write(table, name, batch_id)
        own, path = self.own.setdefault(name, []), f"{self.folder}/{name}/batch_id={batch_id:012d}"
        if path not in own:
            own.append(path)
        while len(own) > 2:
            fs, path = versions._fs(table.sparkSession, own.pop(0))
            fs.delete(path, True)
        return new

    def all(self, spark: SparkSession, name: str) -> DataFrame:
        """The rows that all batches wrote."""
        return spark.read.parquet(f"{self.folder}/{name}")


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str, timeout_s: float | None = None) -> None:
    """Hand everything that has landed to ``process`` in micro-batches, each read once, and stop."""
    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(), timeout_s)


def received(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
    """Add a batch's records to the offset ranges read so far and return the ranges.

    Ranges are merged spans of offsets per topic and partition with the number of records
    met in them, so they grow with the gaps of a topic and not with its records. A record
    that fills a gap joins its neighbours, however late it comes.
    """
    offset = F.col("record_offset").cast("bigint")
    new = batch.groupBy(*RECORD, offset.alias("first")).agg(F.count("*").alias("n_records")).withColumn("last", F.col("first"))
    old = tables.before(batch.sparkSession, "ranges", batch_id)
    both = new if old is None else new.unionByName(old.drop("batch_id"))
    return tables.replace(merged(both, RECORD, 1, [F.sum("n_records").alias("n_records")], OFFSET_BITS), "ranges", batch_id)


def first_copies(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
    """The records of a batch that no earlier batch has read, one copy of each."""
    return unread(batch.dropDuplicates([*RECORD, "record_offset"]), tables, batch_id)


def unread(batch: DataFrame, tables: CarriedTables, batch_id: int) -> DataFrame:
    """The records of a batch that no earlier batch has read, with their copies."""
    old = tables.before(batch.sparkSession, "ranges", batch_id)
    if old is None:
        return batch
    return outside(batch, "record_offset", old, RECORD, OFFSET_BITS, lambda met: tables.replace(met, "ranges_met", batch_id))
