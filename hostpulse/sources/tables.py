"""Reading the telemetry tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hostpulse.model import DISK, FAMILIES, NET, WIDE_COLUMNS


def _log(partition: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("topic", T.StringType(), True),
            T.StructField("kafka_partition", partition, True),
            T.StructField("kafka_offset", T.LongType(), True),
            T.StructField("arrived_at", T.TimestampType(), True),
            T.StructField("msg_key", T.BinaryType(), True),
            T.StructField("msg_value", T.BinaryType(), True),
        ]
    )


def _text(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Declared schemas of the telemetry tables. Reading with a declared schema
# skips footer inference, which would otherwise run a job per read and touch
# every file's footer on large tables.
SCHEMAS: dict[str, T.StructType] = {
    "host_metrics": _text(WIDE_COLUMNS),
    "sent_metrics": _text(WIDE_COLUMNS),
    "dated_metrics": _text(WIDE_COLUMNS),
    "topic_log": _log(T.IntegerType()),
    "retry_log": _log(T.LongType()),
    **{f"{f.name}_landed": _text(f.columns) for f in FAMILIES},
    **{f"{f.name}_archive": _text(f.columns) for f in (NET, DISK)},
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``data_dir`` as a lazy DataFrame.

    Parquet keeps column pruning and filter pushdown: later selects and filters
    reach the scan as ``ReadSchema`` and ``PushedFilters``.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def host_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sample export: ts, server_id and five measures, all text."""
    return read_table(spark, data_dir, "host_metrics")


def topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log: topic, kafka_partition, kafka_offset, arrived_at, msg_key, msg_value."""
    return read_table(spark, data_dir, "topic_log")


def landed(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """A landed family file (``cpu``, ``mem``, ``net`` or ``disk``), all columns text."""
    return read_table(spark, data_dir, f"{family}_landed")
