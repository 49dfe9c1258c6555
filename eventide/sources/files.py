"""File sources and sinks: text lines, typed CSV and JSON lines, batch or stream.

Schemas are always declared (a ``StructType`` or DDL string); nothing is
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); file splits give the parallelism."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, landing_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of the lines of files landing in a folder."""
    r = spark.readStream
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.text(landing_dir)


def read_json_lines(spark: SparkSession, path: str, schema, streaming: bool = False) -> DataFrame:
    """JSON lines with a declared schema; malformed lines keep their text in
    ``_corrupt_record``."""
    r = spark.readStream if streaming else spark.read
    return (r.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def read_csv(spark: SparkSession, path: str, schema, streaming: bool = False,
             header: bool = False) -> DataFrame:
    """Typed CSV (RFC 4180 quoting) with a declared schema."""
    r = spark.readStream if streaming else spark.read
    return (r.schema(schema).option("header", str(header).lower()).option("quote", '"')
            .option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_text_lines(df: DataFrame, path: str, sep: str = "\t") -> None:
    """One line per row (columns joined by ``sep``), one file per task."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    df.select(line).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Rows as CSV; fields holding the separator, quotes or line breaks are quoted."""
    (df.write.mode("overwrite").option("header", str(header).lower()).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
