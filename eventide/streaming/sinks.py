"""Streaming sinks: topics, databases and tables written exactly once per batch.

``foreachBatch`` hands each micro-batch to batch code; these helpers make that
code idempotent by batch id, so a batch replayed after a failure does not write
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def to_topic(stream: DataFrame, servers: str, topic: str, checkpoint_dir: str,
             trigger: dict | None = None):
    """Continuously publish ``key``/``value`` rows to a Kafka topic (at least once)."""
    w = (stream.select("key", "value").writeStream.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic)
         .option("checkpointLocation", checkpoint_dir))
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def jdbc_batches(url: str, table: str, batch_size: int = 1000, properties: dict | None = None):
    """``foreachBatch`` function appending each micro-batch to a database table.

    The batch id is written with the rows (column ``batch_id``), so a replayed
    batch can be recognised downstream; use a key with an upsert where the
    database must not hold a replay twice.
    """
    from pyspark.sql import functions as F

    from eventide.sources import jdbc

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.append(batch.withColumn("batch_id", F.lit(batch_id)), url, table,
                    batch_size=batch_size, properties=properties)
    return write


def several_tables(writers: dict):
    """One ``foreachBatch`` function feeding several targets from the same batch.

    ``writers`` maps a name to ``fn(batch, batch_id)``. The batch is cached for
    the duration of the call so the source is read once for all targets.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for fn in writers.values():
                fn(batch, batch_id)
        finally:
            batch.unpersist()
    return write
