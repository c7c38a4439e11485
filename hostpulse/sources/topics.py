"""Topic transports: publishing messages and subscribing to them.

Two transports carry the same envelope ``(topic, msg_key, msg_value)``:

* ``files``  a folder of Parquet files partitioned by ``topic``; new files are
  new messages. A topic filter prunes partitions at the scan.
* ``kafka``  Spark's Kafka source and sink (``spark-sql-kafka`` must be on the
  classpath); ``options`` carries ``kafka.bootstrap.servers`` and the like.

Subscribing always returns the columns of the message log: ``topic,
kafka_partition, kafka_offset, arrived_at, msg_key, msg_value``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostpulse.sources.tables import SCHEMAS

LOG_SCHEMA = SCHEMAS["topic_log"]

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
    ]
)


def watchable_path(path: str) -> str:
    """A path a file stream source can watch.

    File sources watch folders or glob patterns. A single local file is
    watched through a glob that matches only that file.
    """
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def publish(messages: DataFrame, target: str, transport: str = "files", options: dict | None = None, topics=()) -> dict:
    """Write each keyless message to its topic and return messages sent per topic and in total.

    ``messages`` needs ``topic`` and ``msg_value`` columns. Counting rides on
    the write through an observation, so the messages are produced once.
    """
    obs = Observation("published")
    topic_names = list(topics) or None
    aggs = [F.count(F.lit(1)).alias("total")]
    if topic_names:
        aggs += [F.count_if(F.col("topic") == t).alias(t) for t in topic_names]
    env = messages.select(F.lit(None).cast("binary").alias("msg_key"), "msg_value", "topic").observe(obs, *aggs)
    if transport == "files":
        env.write.mode("append").partitionBy("topic").parquet(target)
    elif transport == "kafka":
        (
            env.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "topic")
            .write.format("kafka")
            .options(**(options or {}))
            .save()
        )
    else:
        raise ValueError(f"unknown transport {transport!r}")
    return dict(obs.get)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages written by :func:`publish` with the files transport (batch)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(target)


def subscribe(
    spark: SparkSession,
    source: str,
    topics,
    transport: str = "files",
    options: dict | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming message log of the given topics, read from the earliest position.

    For the files transport ``source`` is a message-log folder, file or glob
    whose files carry the log columns; a micro-batch takes files up to
    ``max_bytes_per_trigger`` bytes, one at least. For Kafka ``source`` is the
    bootstrap servers, and ``options`` bounds the batches.
    """
    topics = list(topics)
    if transport == "files":
        reader = spark.readStream.schema(LOG_SCHEMA)
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        return reader.parquet(watchable_path(source)).where(F.col("topic").isin(*topics))
    if transport == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .options(**(options or {}))
        )
        return reader.load().select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("arrived_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )
    raise ValueError(f"unknown transport {transport!r}")
