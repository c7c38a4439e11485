"""Event-time streaming with a per-message lateness rule and closing windows.

Messages are consumed in arrival order. A message is *late*, and dropped,
when its event time is more than ``delay`` before the latest event time of all
messages consumed before it. Spark's own watermark moves once per micro-batch,
which would keep late messages that share a batch with the message that made
them late; this module applies the rule to every message instead:

* inside a micro-batch the latest earlier event time is a distributed prefix
  maximum: rows are range-partitioned in arrival order, each partition
  computes a running maximum, and partition maxima are combined in a table
  with one row per partition (bounded by the partition count, so it is
  broadcast);
* across micro-batches a one-row high-water mark is kept per batch id in the
  checkpoint folder.

A window ending at or before ``high-water mark - delay`` can no longer change,
because every later message with an earlier event time is dropped; such windows
are appended to the output once. A batch hands on only the rows that open
windows may still need, so what is stored is bounded by the length of a window
and the delay, not by the length of the stream. When the input is exhausted the
windows still open are written as a separate snapshot, so the result covers
every window.

Messages may be read in any order if the job has a buffer that restores the
order of their arrival.

Every write of batch ``N`` goes to folders named after ``N`` that it overwrites:
a replayed batch replaces its own output, and a restart with the same checkpoint
neither loses nor repeats rows or windows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostpulse.functions.clock import utc_day_start_micros
from hostpulse.functions.parsing import clock_micros
from hostpulse.sources.files import latest_batch_before, read_or_empty
from hostpulse.sources.topics import LOG_SCHEMA
from hostpulse.streaming.arrival_order import ArrivalBuffer
from hostpulse.streaming.batch_state import BatchState

ORDER = ["arrived_at", "topic", "kafka_partition", "kafka_offset"]


def event_micros(ts_text: Column | str = "ts", arrived_at: Column | str = "arrived_at") -> Column:
    """Event time in epoch microseconds: the clock text on the UTC date of arrival (null if unparsable)."""
    arrived = F.col(arrived_at) if isinstance(arrived_at, str) else arrived_at
    return utc_day_start_micros(arrived) + clock_micros(ts_text)


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds as a ``timestamp_ntz`` of the UTC wall clock (time zone independent)."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def flag_late(rows: DataFrame, event_col: str, carried_max: int | None, delay_us: int, order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``prior_max`` (latest earlier event time) and ``late`` to rows of one micro-batch.

    ``carried_max`` is the latest event time of all earlier batches. The
    partitioned rows are checkpointed, so that rows and partition maxima see the
    same partitions.
    """
    cols = [F.col(c) for c in order]
    ranged = rows.repartitionByRange(*cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_pid").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_run", F.max(event_col).over(before))
    part_max = local.groupBy("_pid").agg(F.max(event_col).alias("_pmax"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select("_pid", F.max("_pmax").over(earlier).alias("_prefix"))
    carried = F.lit(carried_max).cast("bigint")
    joined = local.join(F.broadcast(prefix), "_pid", "left")
    prior = F.greatest(carried, F.col("_prefix"), F.col("_run"))
    return (
        joined.withColumn("prior_max", prior)
        .withColumn("late", F.coalesce(F.col(event_col) < F.col("prior_max") - F.lit(delay_us), F.lit(False)))
        .drop("_pid", "_run", "_prefix")
    )


@dataclass(frozen=True)
class WindowedOutput:
    """How kept rows become windows: a frame builder and the window size in seconds."""

    build: Callable[[DataFrame], DataFrame]
    size_seconds: int


@dataclass
class EventTimeJob:
    """A streaming job over a message log with per-message lateness and closing windows.

    ``select_rows`` turns a micro-batch of the log into rows with the ``ORDER``
    columns and ``event_us`` (epoch microseconds). Rows with a null
    ``event_us`` do not take part: they are never late, do not move the
    high-water mark and are neither counted nor kept. ``windows`` is optional;
    without it only drop counts are kept. ``buffer`` restores the order of
    arrival; without it, messages have to be read in that order.
    """

    work_dir: str
    select_rows: Callable[[DataFrame], DataFrame]
    delay_seconds: int = 30
    windows: WindowedOutput | None = None
    buffer: ArrivalBuffer | None = None
    _needed: BatchState | None = None

    def path(self, *parts: str) -> str:
        return os.path.join(self.work_dir, *parts)

    # state ---------------------------------------------------------------
    def _previous_state(self, spark: SparkSession, batch_id: int):
        done = latest_batch_before(spark, self.path("state"), batch_id)
        if done is None:
            return None, None
        state = spark.read.schema("max_us bigint, bound_us bigint").json(done).first()
        return state["max_us"], state["bound_us"]

    def _save_state(self, spark: SparkSession, batch_id: int, max_us, bound_us) -> None:
        spark.createDataFrame([(max_us, bound_us)], "max_us bigint, bound_us bigint").write.mode("overwrite").json(
            self.path("state", f"batch={batch_id:012d}")
        )

    # one micro-batch -----------------------------------------------------
    def _flagged(self, messages: DataFrame, carried_max) -> DataFrame:
        """The rows of ``messages`` that have an event time, with ``late`` and ``prior_max``."""
        # Range partitioning reads its input twice; keeping the rows avoids decoding the messages twice.
        rows = self.select_rows(messages).persist()
        try:
            return flag_late(rows, "event_us", carried_max, self.delay_seconds * 1_000_000).where(F.col("event_us").isNotNull())
        finally:
            rows.unpersist()

    def _count_drops(self, flagged: DataFrame, folder: str) -> None:
        flagged.groupBy("topic").agg(
            F.count(F.lit(1)).alias("consumed"),
            F.count_if("late").alias("dropped"),
            F.max(F.when(F.col("late"), F.col("prior_max") - F.col("event_us"))).alias("max_lag_us"),
        ).write.mode("overwrite").parquet(folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried_max, prev_bound = self._previous_state(spark, batch_id)
        flagged = self._flagged(self.buffer.release(batch, batch_id) if self.buffer else batch, carried_max).persist()
        try:
            self._count_drops(flagged, self.path("drops", f"batch={batch_id:012d}"))
            batch_max = flagged.agg(F.max("event_us")).first()[0]
            seen = [v for v in (carried_max, batch_max) if v is not None]
            new_max = max(seen) if seen else None
            bound = new_max - self.delay_seconds * 1_000_000 if new_max is not None else prev_bound
            if self.windows is not None:
                rows = self._open_rows(spark, batch_id, flagged)
                if bound is not None and (prev_bound is None or bound > prev_bound):
                    closed = self._windows_between(rows, prev_bound, bound)
                    closed.write.mode("overwrite").parquet(self.path("closed", f"batch={batch_id:012d}"))
                    rows = rows.where(F.col("event_us") >= F.lit(bound - self.windows.size_seconds * 1_000_000))
                self._needed.save(rows, batch_id)
        finally:
            flagged.unpersist()
        self._save_state(spark, batch_id, new_max, bound)

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        return self.select_rows(spark.createDataFrame([], LOG_SCHEMA))

    def _open_rows(self, spark: SparkSession, batch_id: int, flagged: DataFrame) -> DataFrame:
        """The rows on time in ``flagged`` and those that earlier batches kept for windows still open."""
        if self._needed is None:
            self._needed = BatchState(self.path("needed"), self._no_rows(spark).schema)
        return self._needed.before(spark, batch_id).unionByName(flagged.where(~F.col("late")).drop("late", "prior_max"))

    def _windows_between(self, rows: DataFrame, low_us, high_us) -> DataFrame:
        """Windows over ``rows`` whose end lies in ``(low_us, high_us]`` (``None`` for unbounded)."""
        frame = self.windows.build(rows if high_us is None else rows.where(F.col("event_us") < F.lit(high_us)))
        end_us = _ntz_micros(F.col("window_end"))
        keep = F.lit(True)
        if low_us is not None:
            keep = keep & (end_us > F.lit(low_us))
        if high_us is not None:
            keep = keep & (end_us <= F.lit(high_us))
        return frame.where(keep)

    # running and finishing -------------------------------------------------
    def run(self, log_stream: DataFrame, available_now: bool = True):
        """Run the stream (to the end of the available input by default) and return the query."""
        writer = log_stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.path("checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        q = writer.start()
        if available_now:
            q.awaitTermination()
        return q

    def flush_open_windows(self, spark: SparkSession) -> None:
        """After the input ends, write what it leaves open as a snapshot: drop counts of messages still waiting, and open windows.

        The state stays as it is, so the job can go on if more input appears.
        """
        last = 1 << 62
        carried_max, bound = self._previous_state(spark, last)
        flagged = self._flagged(self.buffer.rest(spark) if self.buffer else spark.createDataFrame([], LOG_SCHEMA), carried_max).persist()
        try:
            self._count_drops(flagged, self.path("drops", "batch=rest"))
            if self.windows is not None:
                self._windows_between(self._open_rows(spark, last, flagged), bound, None).write.mode("overwrite").parquet(self.path("open"))
        finally:
            flagged.unpersist()

    def windows_result(self, spark: SparkSession) -> DataFrame:
        """Closed windows plus the open-window snapshot."""
        schema = self.windows.build(self._no_rows(spark)).schema
        closed = read_or_empty(spark, self.path("closed"), T.StructType(schema.fields + [T.StructField("batch", T.StringType())]))
        return closed.drop("batch").unionByName(read_or_empty(spark, self.path("open"), schema))

    def drop_counts(self, spark: SparkSession) -> DataFrame:
        """Per topic: consumed rows, dropped late rows and the largest lag of a dropped row (seconds)."""
        schema = "topic string, consumed bigint, dropped bigint, max_lag_us bigint, batch string"
        d = read_or_empty(spark, self.path("drops"), schema)
        return d.groupBy("topic").agg(
            F.sum("consumed").cast("bigint").alias("consumed"),
            F.sum("dropped").cast("bigint").alias("dropped"),
            (F.max("max_lag_us") / 1_000_000.0).alias("max_lag_seconds"),
        )


def _ntz_micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
