"""Tables kept as version folders: each write adds one, readers take committed ones."""

from __future__ import annotations

from pyspark.sql import SparkSession


def version_path(table_path: str, version: int) -> str:
    """The folder of one version."""
    return f"{table_path}/v={version:08d}"


def _versions(spark: SparkSession, table_path: str, committed: bool) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    folders = [st.getPath() for st in fs.listStatus(hpath) if st.getPath().getName().startswith("v=")]
    return sorted(int(p.getName()[2:]) for p in folders
                  if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Versions whose write finished, oldest first."""
    return _versions(spark, table_path, committed=True)


def next_version(spark: SparkSession, table_path: str) -> int:
    """A version number no earlier write used, finished or not."""
    return max(_versions(spark, table_path, committed=False), default=0) + 1


def newest_parts(spark: SparkSession, table_path: str, column: str) -> dict[int, str]:
    """The newest committed folder of each part, for versions that hold only some parts.

    Versions are partitioned by the whole-number ``column``."""
    jvm, parts = spark.sparkContext._jvm, {}
    for version in committed_versions(spark, table_path):
        hpath = jvm.org.apache.hadoop.fs.Path(version_path(table_path, version))
        for status in hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath):
            name, _, value = status.getPath().getName().partition("=")
            if name == column:
                parts[int(value)] = status.getPath().toString()
    return parts
