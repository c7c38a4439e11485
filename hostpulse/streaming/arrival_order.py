"""A buffer that hands on the messages of a log in order of arrival, whatever the order in which they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.sources.topics import LOG_SCHEMA
from hostpulse.streaming.batch_state import BatchState

_PARTITION = ["topic", "kafka_partition"]


def first_offsets(log: DataFrame) -> DataFrame:
    """``topic, kafka_partition, next_offset``: where each partition of a message log begins."""
    return log.groupBy(*_PARTITION).agg(F.min("kafka_offset").alias("next_offset"))


class ArrivalBuffer:
    """Holds messages back until all earlier ones have been read.

    Offsets within a partition are consecutive, unique and follow arrival. So the
    messages of a partition are complete up to the first missing offset, and a
    message may pass once every partition is complete beyond its arrival time.
    What has to wait is the state handed to the next micro-batch. ``starts``
    (see :func:`first_offsets`) names the partitions to wait for; one without
    new messages holds the others back until the input ends.
    """

    def __init__(self, work_dir: str, starts: DataFrame):
        self.starts = starts
        self.waiting = BatchState(f"{work_dir}/waiting", LOG_SCHEMA)
        # One row per partition: the first offset not read yet, and the arrival of the message before it.
        self.progress = BatchState(f"{work_dir}/progress", "topic string, kafka_partition int, next_offset bigint, complete_us bigint")

    def _progress_before(self, spark: SparkSession, batch_id: int) -> dict[tuple, tuple]:
        """Per partition, the first offset not read yet and the arrival of the message before it (null if none was read)."""
        saved = {(r[0], r[1]): (r[2], r[3]) for r in self.progress.before(spark, batch_id).collect()}
        return saved or {(r["topic"], r["kafka_partition"]): (r["next_offset"], None) for r in self.starts.collect()}

    def _complete(self, pending: DataFrame, before: dict[tuple, tuple]) -> dict[tuple, tuple]:
        """``before``, moved on by the messages of ``pending``. There is one entry per partition, however many messages."""
        at = F.col("kafka_offset")
        reach = [(F.max(at) + 1).alias("next_offset"), F.max(F.unix_micros("arrived_at")).alias("complete_us")]
        spans = pending.groupBy(*_PARTITION).agg(*reach, F.min(at).alias("first"), F.count("*").alias("messages")).collect()
        gapless = all(r["next_offset"] - r["first"] == r["messages"] and r["first"] <= before.get((r[0], r[1]), (r["first"],))[0] for r in spans)
        if not gapless:
            # The messages up to the first missing offset of each partition.
            spark = pending.sparkSession
            known = spark.createDataFrame([(*key, first) for key, (first, _) in before.items()], "topic string, kafka_partition int, first bigint")
            steps = [
                pending.select(*_PARTITION, at.alias("at"), F.lit(1).alias("here"), F.lit(0).alias("followed")),
                pending.select(*_PARTITION, (at - 1).alias("at"), F.lit(0).alias("here"), F.lit(1).alias("followed")),
                known.select(*_PARTITION, (F.col("first") - 1).alias("at"), F.lit(1).alias("here"), F.lit(0).alias("followed")),
            ]
            offsets = steps[0].unionByName(steps[1]).unionByName(steps[2]).groupBy(*_PARTITION, "at").agg(F.max("here").alias("here"), F.max("followed").alias("followed"))
            gaps = offsets.where("here = 1 AND followed = 0").join(F.broadcast(known), _PARTITION, "left").where("first IS NULL OR at >= first - 1")
            ends = gaps.groupBy(*_PARTITION).agg(F.min("at").alias("end"))
            spans = pending.join(F.broadcast(ends), _PARTITION).where(at <= F.col("end")).groupBy(*_PARTITION).agg(*reach).collect()
        moved = dict(before)
        for r in spans:
            first, arrival = before.get((r[0], r[1]), (r["next_offset"], None))
            moved[r[0], r[1]] = (max(first, r["next_offset"]), r["complete_us"] if arrival is None else max(arrival, r["complete_us"]))
        return moved

    def release(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of ``batch`` and of earlier batches that no unread message precedes."""
        spark = batch.sparkSession
        pending = batch.select(*LOG_SCHEMA.names).unionByName(self.waiting.before(spark, batch_id)).persist()
        try:
            progress = self._complete(pending, self._progress_before(spark, batch_id))
            complete = [arrival for _, arrival in progress.values()]
            until = min(complete) if complete and None not in complete else None
            passes = F.coalesce(F.unix_micros("arrived_at") < F.lit(until).cast("bigint"), F.lit(False))
            self.waiting.save(pending.where(~passes), batch_id)
            rows = [(*key, *reached) for key, reached in progress.items()]
            self.progress.save(spark.createDataFrame(rows, self.progress.schema).coalesce(1), batch_id)
            return pending.where(passes)
        finally:
            pending.unpersist()

    def rest(self, spark: SparkSession) -> DataFrame:
        """The messages still waiting, for when the input has ended."""
        return self.waiting.latest(spark)
