"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a data file (not a marker or hidden file) lies anywhere below ``path``."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes in all files below ``path``."""
    hpath, fs = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder; for folders that the calling job itself has written."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def latest_batch_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Path of the latest folder ``batch=<number>`` below ``root`` from before ``batch_id``, if any."""
    done = {int(name.split("=")[1]): name for name in list_dirs(spark, root) if name.startswith("batch=")}
    earlier = [batch for batch in done if batch < batch_id]
    return f"{root}/{done[max(earlier)]}" if earlier else None


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet data below ``path`` read with ``schema``; an empty frame when no data file exists yet."""
    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def save_counts(spark: SparkSession, path: str, counts: dict) -> None:
    """Write a small table of named counts (``name, count``) as JSON, replacing an earlier one."""
    rows = [(str(k), None if v is None else int(v)) for k, v in counts.items()]
    spark.createDataFrame(rows, "name string, count bigint").coalesce(1).write.mode("overwrite").json(path)
