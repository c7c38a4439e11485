"""Streaming jobs over the message log and the wide export.

Each job reads its source with Structured Streaming, keeps its progress in a
checkpoint below the shared work folder and runs to the end of the available
input (``availableNow``); run again with the same folder, it continues where
it stopped. The returned DataFrame is the job's final output read back.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostpulse.functions.clock import format_clock
from hostpulse.functions.messages import STATUS_OK, decode_messages
from hostpulse.functions.numeric import half_up_mean
from hostpulse.functions.parsing import parse_decimal
from hostpulse.model import CPU, CPU_MEM_RULE, DEFAULT_WINDOW, DISK, FAMILIES, MEASURES, MEM, NET, NET_DISK_RULE
from hostpulse.operators import reports as R
from hostpulse.operators import windows as W
from hostpulse.operators.alerts import report_rows
from hostpulse.operators.sequences import join_null_safe, spaced_first_rows
from hostpulse.session import new_work_dir
from hostpulse.sources import tables
from hostpulse.sources.files import latest_batch_before, read_or_empty
from hostpulse.sources.topics import read_published, subscribe, watchable_path
from hostpulse.streaming import landing
from hostpulse.streaming.arrival_order import ArrivalBuffer, first_offsets
from hostpulse.streaming.event_time import ORDER, EventTimeJob, WindowedOutput, event_micros, micros_to_ntz
from hostpulse.streaming.fleet_status import FleetStatus


# Bytes of new files that a batch takes, one file at least; bounds the first batch of a job that starts behind a backlog.
BYTES_PER_BATCH = 64 << 30
# Copies of a row that spread one payload's messages over as many tasks.
_SPREAD = 32


def _log_stream(spark: SparkSession, data_dir: str, topics) -> DataFrame:
    return subscribe(spark, tables.table_path(data_dir, "topic_log"), [f.topic for f in topics], max_bytes_per_trigger=BYTES_PER_BATCH)


def _file_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Table ``table`` as a stream of its files, in batches of bounded size."""
    reader = spark.readStream.schema(tables.SCHEMAS[table]).option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.parquet(watchable_path(tables.table_path(data_dir, table)))


def _run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every batch available now to ``process``."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_land_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both consumers as one streaming job: land every decodable message of the four topics."""
    work = new_work_dir(spark, "stream_land")
    out = os.path.join(work, "landed")
    landing.run_landing(_log_stream(spark, data_dir, FAMILIES), out, os.path.join(work, "checkpoint"))
    return landing.read_ledger(spark, out).select("topic", "kafka_partition", "kafka_offset", "ts", "server_id", *MEASURES)


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message counts per topic, refreshed after every micro-batch, plus a total row."""
    work = new_work_dir(spark, "stream_counts")
    counts = _file_stream(spark, data_dir, "topic_log").groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    target = os.path.join(work, "counts")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small, one row per topic) table.
        batch.write.mode("overwrite").parquet(target)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(refresh)
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    per_topic = spark.read.parquet(target)
    total = per_topic.agg(F.lit(None).cast("string").alias("topic"), F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("messages"))
    return per_topic.unionByName(total)


class RetryFilter:
    """Per-batch retry deduplication with the last ``window`` of kept payloads as state.

    Most payload groups of a batch are settled by one aggregation: a group
    whose copies all lie within the window and that follows no kept copy of
    an earlier batch keeps exactly its first copy. The rest follow the rule in
    arrival order through :func:`~hostpulse.operators.sequences.spaced_first_rows`,
    which never gathers one payload's copies in a task. The state, the
    arrival time of the last kept copy per payload, is written per batch id
    and pruned to the window, so it holds only recent payloads.
    """

    def __init__(self, work_dir: str, window_us: int):
        self.work_dir = work_dir
        self.window_us = window_us

    def path(self, *parts: str) -> str:
        return os.path.join(self.work_dir, *parts)

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        done = latest_batch_before(spark, self.path("state"), batch_id)
        return None if done is None else spark.read.parquet(done)

    def emit(self, rows: DataFrame, kept: DataFrame, batch_id: int) -> None:
        """Write the output of a batch of ``rows``, of which ``kept`` pass the filter."""
        kept.select("topic", "kafka_partition", "kafka_offset", "arrived_at").write.mode("overwrite").parquet(
            self.path("kept", f"batch={batch_id:012d}")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w = self.window_us
        rows = batch.select(
            "topic", "msg_value", "kafka_partition", "kafka_offset", "arrived_at", F.unix_micros("arrived_at").alias("arrived_us")
        ).persist()
        groups = None
        try:
            first = F.min(F.struct("arrived_us", "kafka_partition", "kafka_offset", "arrived_at"))
            groups = rows.groupBy("topic", "msg_value").agg(first.alias("f"), F.max("arrived_us").alias("last_arrival"))
            state = self._state(spark, batch_id)
            if state is not None:
                groups = join_null_safe(groups, state, ["topic", "msg_value"], "left")
            else:
                groups = groups.withColumn("last_us", F.lit(None).cast("bigint"))
            groups = groups.persist()
            clear = F.col("last_us").isNull() | (F.col("f.arrived_us") - F.col("last_us") > w)
            simple = clear & (F.col("last_arrival") - F.col("f.arrived_us") <= w)
            easy = groups.where(simple).select(
                "topic", "msg_value", "f.kafka_partition", "f.kafka_offset", "f.arrived_at", "f.arrived_us"
            )
            hard_keys = groups.where(~simple).select("topic", "msg_value", "last_us")
            # Joined by payload and offset, so that no task gathers all copies of a payload.
            spread = hard_keys.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
            parted = rows.withColumn("_part", F.pmod("kafka_offset", F.lit(_SPREAD)).cast("int"))
            hard_rows = join_null_safe(parted, spread, ["topic", "msg_value", "_part"]).drop("_part")
            ids = ["topic", "kafka_partition", "kafka_offset"]
            if hard_keys.isEmpty():
                hard = easy.limit(0)
            else:
                # Few rows, read many times below: stored, so that the whole batch is searched for them once.
                found = self.path("levels", f"batch={batch_id:012d}", "rows")
                hard_rows.write.mode("overwrite").parquet(found)
                hard_rows = spark.read.schema(hard_rows.schema).parquet(found)
                chosen = spaced_first_rows(
                    hard_rows, ["topic", "msg_value"], "arrived_us", ids, w, "last_us", self.path("levels", f"batch={batch_id:012d}")
                )
                hard = hard_rows.join(chosen, ids, "left_semi").select(
                    "topic", "msg_value", "kafka_partition", "kafka_offset", "arrived_at", "arrived_us"
                )
            kept = easy.unionByName(hard)
            self.emit(rows, kept, batch_id)
            horizon = rows.agg(F.max("arrived_us")).first()[0]
            recent = F.col("arrived_us") >= F.lit(None if horizon is None else horizon - w).cast("bigint")
            fresh = kept.where(recent).groupBy("topic", "msg_value").agg(F.max("arrived_us").alias("last_us"))
            if state is not None:
                fresh = fresh.unionByName(state).groupBy("topic", "msg_value").agg(F.max("last_us").alias("last_us"))
            if horizon is not None:
                fresh = fresh.where(F.col("last_us") >= F.lit(horizon - w))
            fresh.write.mode("overwrite").parquet(self.path("state", f"batch={batch_id:012d}"))
        finally:
            rows.unpersist()
            if groups is not None:
                groups.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        schema = "topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp, batch string"
        return read_or_empty(spark, self.path("kept"), schema).drop("batch")


def stream_dedup_retries(spark: SparkSession, data_dir: str, window_minutes: int = 10) -> DataFrame:
    """Skip a message when a kept message with the same topic and payload arrived at most ``window_minutes`` before."""
    work = new_work_dir(spark, "stream_dedup")
    job = RetryFilter(work, window_minutes * 60 * 1_000_000)
    _run_batches(_file_stream(spark, data_dir, "topic_log"), job.process, os.path.join(work, "checkpoint"))
    return job.result(spark)


class RetryBursts(RetryFilter):
    """Bursts of copies of one payload, each at most ``window`` after the copy before it.

    Two arrivals in one stretch of ``window`` microseconds always belong to one
    burst, so copies are first counted per payload and stretch, and only these
    counts are strung together. Bursts that later arrivals may still extend are
    the state that one batch hands to the next.
    """

    _SCHEMA = "topic string, msg_value binary, first_us bigint, last_us bigint, deliveries bigint, forwarded bigint"

    def emit(self, rows: DataFrame, kept: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        copies = rows.select("topic", "msg_value", "arrived_us", F.lit(1).alias("copy"), F.lit(0).alias("passed"))
        passed = kept.select("topic", "msg_value", "arrived_us", F.lit(0).alias("copy"), F.lit(1).alias("passed"))
        stretch = F.floor(F.col("arrived_us") / self.window_us)
        counts = copies.unionByName(passed).groupBy("topic", "msg_value", stretch).agg(
            F.min("arrived_us").alias("first_us"),
            F.max("arrived_us").alias("last_us"),
            F.sum("copy").alias("deliveries"),
            F.sum("passed").alias("forwarded"),
        )
        pieces = counts.select("topic", "msg_value", "first_us", "last_us", "deliveries", "forwarded")
        before = latest_batch_before(spark, self.path("open"), batch_id)
        if before is not None:
            pieces = pieces.unionByName(spark.read.schema(self._SCHEMA).parquet(before))

        payload = Window.partitionBy("topic", "msg_value").orderBy("first_us", "last_us")
        gap = F.col("first_us") - F.lag("last_us").over(payload)
        numbered = pieces.withColumn("starts", F.coalesce((gap > self.window_us).cast("int"), F.lit(0)))
        bursts = numbered.withColumn("burst", F.sum("starts").over(payload)).groupBy("topic", "msg_value", "burst").agg(
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("forwarded").alias("forwarded"),
        ).drop("burst").persist()
        try:
            latest = rows.agg(F.max("arrived_us")).first()[0]
            extendable = F.col("last_us") >= F.lit(0 if latest is None else latest - self.window_us)
            bursts.where(~extendable & (F.col("deliveries") > 1)).write.mode("overwrite").parquet(self.path("ended", f"batch={batch_id:012d}"))
            bursts.where(extendable).write.mode("overwrite").parquet(self.path("open", f"batch={batch_id:012d}"))
        finally:
            bursts.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        """All bursts of two or more messages; those still open count as ended with the input."""
        bursts = read_or_empty(spark, self.path("ended"), self._SCHEMA + ", batch string").drop("batch")
        still_open = latest_batch_before(spark, self.path("open"), 1 << 62)
        if still_open is not None:
            bursts = bursts.unionByName(spark.read.schema(self._SCHEMA).parquet(still_open).where("deliveries > 1"))
        return bursts.select(
            "topic",
            "msg_value",
            F.timestamp_micros("first_us").alias("first_arrival"),
            F.timestamp_micros("last_us").alias("last_arrival"),
            "deliveries",
            "forwarded",
        )


def stream_retry_bursts(spark: SparkSession, data_dir: str, window_minutes: int = 10) -> DataFrame:
    """Stuck producers: each burst of deliveries of one payload, and how many of them the retry filter lets through."""
    work = new_work_dir(spark, "stream_retry_bursts")
    job = RetryBursts(work, window_minutes * 60 * 1_000_000)
    log = _file_stream(spark, data_dir, "retry_log").where(F.col("msg_value").isNotNull())
    _run_batches(log, job.process, os.path.join(work, "checkpoint"))
    return job.result(spark)


def stream_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per server: when it was last seen, and its present alert in both reports."""
    work = new_work_dir(spark, "stream_fleet_status")
    job = FleetStatus(work)
    _run_batches(_file_stream(spark, data_dir, "retry_log"), job.process, os.path.join(work, "checkpoint"))
    return job.result(spark)


def _decoded_rows(topics):
    """Row selector for event-time jobs: messages of ``topics`` with their event time.

    ``event_us`` is null unless the message decodes and its clock text
    parses; such rows are carried along (they neither move nor are judged by
    the lateness rule) and dropped after the lateness step. Filtering here
    would let the optimizer copy the JSON parsing into the filter.
    """
    names = [f.topic for f in topics]

    def select(batch: DataFrame) -> DataFrame:
        d = decode_messages(batch.where(F.col("topic").isin(*names)))
        event = F.when(F.col("status") == STATUS_OK, event_micros("ts", "arrived_at"))
        return d.select(*ORDER, event.alias("event_us"), "server_id", *MEASURES)

    return select


def _event_samples(kept: DataFrame, topic: str, measures) -> DataFrame:
    """Kept messages of one topic as samples on event time with exact decimal measures."""
    rows = kept.where((F.col("topic") == topic) & F.col("server_id").isNotNull())
    return rows.select(
        micros_to_ntz(F.col("event_us")).alias("ts"), "server_id", *[parse_decimal(F.col(m).cast("string")).alias(m) for m in measures]
    )


def _cpu_mem_windows(kept: DataFrame) -> DataFrame:
    cpu, mem = _event_samples(kept, CPU.topic, ["cpu_pct"]), _event_samples(kept, MEM.topic, ["mem_pct"])
    pairs = W.pair_summary(cpu, mem, left_sums=["cpu_pct"], right_sums=["mem_pct"])
    return R.mean_frame(pairs, CPU_MEM_RULE, trim_to_first=False)


def _net_disk_windows(kept: DataFrame) -> DataFrame:
    net, disk = _event_samples(kept, NET.topic, ["net_in"]), _event_samples(kept, DISK.topic, ["disk_io"])
    pairs = W.pair_summary(net, disk, left_maxes=["net_in"], right_maxes=["disk_io"])
    return R.peak_frame(pairs, NET_DISK_RULE, cutoff=None)


def _cpu_minutes(kept: DataFrame) -> DataFrame:
    s = _event_samples(kept, CPU.topic, ["cpu_pct"])
    g = s.groupBy("server_id", F.window("ts", "60 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("cpu_pct").alias("s"), F.count("cpu_pct").alias("c")
    )
    return g.select(
        "server_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        half_up_mean(F.col("s"), F.col("c")).alias("avg_cpu"),
    )


def _label_changes(windows: Callable[[DataFrame], DataFrame]) -> WindowedOutput:
    """The changes of a server's label from one window to the next, as output of an event-time job.

    A change spans both its windows and is complete once the later one is.
    """

    def build(kept: DataFrame) -> DataFrame:
        slide = F.expr(f"INTERVAL {DEFAULT_WINDOW.slide_seconds} SECONDS")
        # A server has few windows for a time span, however many samples it sends.
        by_time = Window.partitionBy("server_id").orderBy("window_start")
        adjacent = F.lag("window_start").over(by_time) == F.col("window_start") - slide
        labelled = windows(kept).select(
            "server_id", "window_start", "window_end", F.when(adjacent, F.lag("alert").over(by_time)).alias("from_alert"), F.col("alert").alias("to_alert")
        )
        return labelled.where("from_alert <> to_alert")

    return WindowedOutput(build, DEFAULT_WINDOW.size_seconds + DEFAULT_WINDOW.slide_seconds)


def _run_event_job(spark: SparkSession, data_dir: str, name: str, topics, windows: WindowedOutput | None) -> EventTimeJob:
    work = new_work_dir(spark, name)
    starts = first_offsets(tables.topic_log(spark, data_dir).where(F.col("topic").isin(*[f.topic for f in topics])))
    job = EventTimeJob(work, _decoded_rows(topics), 30, windows, ArrivalBuffer(f"{work}/arrival", starts))
    job.run(_log_stream(spark, data_dir, topics))
    job.flush_open_windows(spark)
    return job


def cpu_mem_stream_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and still-open CPU/memory windows of the streaming report (real window bounds)."""
    job = _run_event_job(spark, data_dir, "stream_cpu_mem", (CPU, MEM), WindowedOutput(_cpu_mem_windows, 30))
    return job.windows_result(spark)


def stream_cpu_mem_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CPU/memory alert report kept current as messages arrive; late messages are dropped."""
    return report_rows(cpu_mem_stream_frame(spark, data_dir), CPU_MEM_RULE)


def stream_net_disk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network/disk alert report kept current as messages arrive; late messages are dropped."""
    job = _run_event_job(spark, data_dir, "stream_net_disk", (NET, DISK), WindowedOutput(_net_disk_windows, 30))
    return report_rows(job.windows_result(spark), NET_DISK_RULE)


def stream_late_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: messages consumed with an event time, those dropped as late and the largest lag."""
    job = _run_event_job(spark, data_dir, "stream_late_drops", FAMILIES, None)
    return job.drop_counts(spark)


def stream_cpu_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and event-time minute: CPU readings and their exact mean, emitted as minutes close."""
    job = _run_event_job(spark, data_dir, "stream_cpu_minutes", (CPU,), WindowedOutput(_cpu_minutes, 60))
    w = job.windows_result(spark)
    return w.select("server_id", format_clock("window_start").alias("minute_start"), "readings", "avg_cpu")


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a server's CPU/memory label from one window to the next, emitted as windows close."""
    job = _run_event_job(spark, data_dir, "stream_cpu_mem_changes", (CPU, MEM), _label_changes(_cpu_mem_windows))
    changes = job.windows_result(spark)
    return changes.select("server_id", format_clock("window_start").alias("window_start"), "from_alert", "to_alert")


def stream_net_disk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a server's network/disk label from one window to the next, with date, emitted as windows close."""
    job = _run_event_job(spark, data_dir, "stream_net_disk_changes", (NET, DISK), _label_changes(_net_disk_windows))
    return job.windows_result(spark).select("server_id", "window_start", "from_alert", "to_alert")


def stream_publish_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer as a streaming job: publish four messages per wide row as export files appear.

    The file sink's commit log makes the publish exactly-once across restarts.
    """
    from hostpulse.plans.messages import split_families, typed_wide

    work = new_work_dir(spark, "stream_publish")
    msgs = split_families(typed_wide(_file_stream(spark, data_dir, "host_metrics"))).select(F.lit(None).cast("binary").alias("msg_key"), "msg_value", "topic")
    target = os.path.join(work, "topics")
    q = (
        msgs.writeStream.format("parquet")
        .partitionBy("topic")
        .option("path", target)
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    published = read_published(spark, target)
    sent = published.rollup("topic").agg(F.count(F.lit(1)).alias("count")).select(F.coalesce("topic", F.lit("total")).alias("name"), "count")
    sent.coalesce(1).write.mode("overwrite").json(os.path.join(work, "sent_counts"))
    decoded = decode_messages(published)
    return decoded.select("topic", "ts", "server_id", *MEASURES)

