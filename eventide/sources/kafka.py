"""Topic sources and sinks.

With ``servers`` these use Spark's ``kafka`` format (the connector package must
be on the classpath). Without it, a topic is stood in for by a folder of
Kafka-shaped Parquet records (``key, value, topic, partition, offset,
timestamp``), which keeps the jobs runnable where no broker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_messages(df: DataFrame, value, key=None) -> DataFrame:
    """Kafka message columns: string ``key`` (may be null) and string ``value``."""
    k = key if key is not None else F.lit(None).cast("string")
    return df.select(k.cast("string").alias("key"), value.cast("string").alias("value"))


def publish(messages: DataFrame, topic: str, servers: str | None = None,
            landing_dir: str | None = None, options: dict | None = None) -> None:
    """Write ``key``/``value`` messages to ``topic`` (at least once)."""
    if servers:
        w = (messages.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", servers).option("topic", topic))
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    if not landing_dir:
        raise ValueError("give servers or a landing_dir")
    (messages.select("key", "value", F.lit(topic).alias("topic"),
                     F.spark_partition_id().alias("partition"),
                     F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"))
     .write.mode("append").parquet(landing_dir))


def read_published(spark: SparkSession, topic: str, servers: str | None = None,
                   landing_dir: str | None = None, starting: str = "earliest") -> DataFrame:
    """Read a topic in batch from ``starting`` offsets with its metadata columns."""
    if servers:
        r = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("subscribe", topic).option("startingOffsets", starting).load())
        return r.select(F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"), "topic", "partition",
                        "offset", "timestamp")
    return spark.read.parquet(landing_dir).where(F.col("topic") == topic)


def read_stream(spark: SparkSession, topic: str, servers: str,
                starting: str = "earliest") -> DataFrame:
    """Stream a topic: string key and value plus offset and broker time."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting).load())
    return r.select(F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"),
                    F.col("partition").alias("topic_partition"),
                    F.col("offset").alias("record_offset"),
                    F.col("timestamp").alias("record_time"))
