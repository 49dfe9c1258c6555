"""Versioned Parquet tables: every batch writes a complete new version.

Each version is a folder ``v=<number>`` under the table folder. A version
counts only once its write committed (Spark's ``_SUCCESS`` marker), so a job
that dies mid-write leaves the previous version current and can simply rerun.
Readers take the highest committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of the table, ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            done = st.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:08d}"


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed version, or None for a new table."""
    vs = list_versions(spark, table_dir)
    return spark.read.parquet(version_path(table_dir, vs[-1])) if vs else None


def write_next(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version and return its path."""
    vs = list_versions(df.sparkSession, table_dir)
    path = version_path(table_dir, (vs[-1] + 1) if vs else 1)
    df.write.mode("overwrite").parquet(path)
    return path
