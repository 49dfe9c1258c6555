"""Generated tables: sequences, bounded random integers and random strings.

Values are hashes of the row number and a seed rather than a random-number
stream, so a retried task or a rerun with the same seed produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Alphabet of the random strings: a-z then A-Z.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def random_int(id_col, seed: int, lo: int, hi: int, salt: int = 0):
    """Integer in ``[lo, hi]`` drawn from a hash of the row id."""
    return (F.pmod(F.xxhash64(id_col, F.lit(seed), F.lit(salt)), F.lit(hi - lo + 1)) + lo).cast("int")


def random_letters(id_col, seed: int, length: int, salt: int = 1000):
    """``length`` letters from ``LETTERS`` drawn from hashes of the row id."""
    chars = [F.substring(F.lit(LETTERS),
                         random_int(id_col, seed, 1, len(LETTERS), salt + i), 1)
             for i in range(length)]
    return F.concat(*chars)


def generated_rows(spark: SparkSession, n: int, seed: int = 42, low: int = 1, high: int = 1000,
                   str_len: int = 10, num_partitions: int | None = None) -> DataFrame:
    """``n`` rows: ``f_sequence`` 1..n, ``f_random`` in ``[low, high]``,
    ``f_random_str`` of ``str_len`` letters and ``ts``, fixed for the run."""
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = spark.range(1, n + 1, numPartitions=max(1, parts))
    return ids.select(
        F.col("id").cast("int").alias("f_sequence"),
        random_int(F.col("id"), seed, low, high).alias("f_random"),
        random_letters(F.col("id"), seed, str_len).alias("f_random_str"),
        F.current_timestamp().alias("ts"))
