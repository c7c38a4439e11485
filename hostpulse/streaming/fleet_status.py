"""The present state of every server, kept current while messages arrive."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.messages import STATUS_OK, decode_messages
from hostpulse.functions.numeric import half_up_mean, to_cents
from hostpulse.functions.parsing import MEASURE_DECIMAL, parse_decimal, parse_timestamp
from hostpulse.model import CPU, CPU_MEM_RULE, DEFAULT_WINDOW, DISK, MEM, NET, NET_DISK_RULE, SlidingWindow
from hostpulse.operators import windows as W
from hostpulse.operators.alerts import classify
from hostpulse.operators.sequences import epoch_micros_ntz
from hostpulse.streaming.batch_state import BatchState
from hostpulse.streaming.event_time import micros_to_ntz

_MEASURES = ["cpu_pct", "mem_pct", "net_in", "disk_io"]


class FleetStatus:
    """One row per server: when it was last seen, and its alerts in the window of its newest pair of samples.

    Of the windows that hold a server's newest cpu/mem pair, the one that starts
    first is the fullest; the same goes for net/disk. Nothing is dropped as
    late: a sample counts as long as it lies in that window or may still become
    part of a newer pair, and is forgotten after that. So memory is bounded by
    the servers, not by the length of the log, and neither the order of messages
    nor the cut into batches changes a row. A sample counts once however often
    it was sent.
    """

    def __init__(self, work_dir: str, window: SlidingWindow = DEFAULT_WINDOW):
        self.slide_us = window.slide_seconds * 1_000_000
        self.reach_us = (window.size_seconds - 1) // window.slide_seconds * self.slide_us
        samples = "topic string, server_id string, ts bigint, " + ", ".join(f"{m} {MEASURE_DECIMAL}" for m in _MEASURES)
        self.samples = BatchState(os.path.join(work_dir, "samples"), samples)
        self.status = BatchState(
            os.path.join(work_dir, "status"),
            "server_id string, last_seen bigint, cpu_mem_window bigint, avg_cpu decimal(18,2), avg_mem decimal(18,2), cpu_mem_alert string, "
            "net_disk_window bigint, max_net_in decimal(18,2), max_disk_io decimal(18,2), net_disk_alert string",
        )

    def _window_of_newest_pair(self, samples: DataFrame, first: str, second: str, name: str) -> DataFrame:
        """Per server with a pair of the two topics, the start of the first window that holds its newest one."""
        keys = samples.groupBy("server_id", "ts").agg(*[F.max(F.col("topic") == t).alias(f"has_{i}") for i, t in enumerate((first, second))])
        newest = F.max("ts")
        return keys.where("has_0 AND has_1").groupBy("server_id").agg((newest - F.pmod(newest, F.lit(self.slide_us)) - self.reach_us).alias(name))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the stored status up to date with a batch of messages."""
        spark = batch.sparkSession
        decoded = decode_messages(batch, parse_measure=parse_decimal).where(F.col("status") == STATUS_OK)
        new = decoded.select("topic", "server_id", epoch_micros_ntz(parse_timestamp("ts")).alias("ts"), *_MEASURES)
        new = new.where(F.col("topic").isin(*[f.topic for f in (CPU, MEM, NET, DISK)]) & F.col("server_id").isNotNull() & F.col("ts").isNotNull())
        samples = new.unionByName(self.samples.before(spark, batch_id)).distinct().persist()
        try:
            windows = self._window_of_newest_pair(samples, CPU.topic, MEM.topic, "cpu_mem_window").join(
                self._window_of_newest_pair(samples, NET.topic, DISK.topic, "net_disk_window"), "server_id", "full"
            )
            since = F.when(F.col("topic").isin(CPU.topic, MEM.topic), F.col("cpu_mem_window")).otherwise(F.col("net_disk_window"))
            useful = samples.join(windows, "server_id", "left").where(since.isNull() | (F.col("ts") >= since)).select(*samples.columns)
            self.samples.save(useful, batch_id)
            seen = samples.select("server_id", "ts").unionByName(self.status.before(spark, batch_id).select("server_id", F.col("last_seen").alias("ts")))
            seen = seen.groupBy("server_id").agg(F.max("ts").alias("last_seen")).join(windows, "server_id", "left")
            self.status.save(self._with_values(seen, self.samples.before(spark, batch_id + 1)), batch_id)
        finally:
            samples.unpersist()

    def _with_values(self, servers: DataFrame, samples: DataFrame) -> DataFrame:
        """``servers`` with the values and labels of their two windows, which hold every pair left in ``samples``."""
        of = lambda family: samples.where(F.col("topic") == family.topic)
        cpu_mem = W.pair_summary(of(CPU).select("server_id", "ts", "cpu_pct"), of(MEM).select("server_id", "ts", "mem_pct"), ["cpu_pct"], ["mem_pct"])
        mean = lambda m: half_up_mean(F.sum(f"{m}_sum"), F.sum(f"{m}_cnt"))
        cpu_mem = cpu_mem.groupBy("server_id").agg(mean("cpu_pct").alias("avg_cpu"), mean("mem_pct").alias("avg_mem"))
        net_disk = W.pair_summary(
            of(NET).select("server_id", "ts", "net_in"), of(DISK).select("server_id", "ts", "disk_io"), left_maxes=["net_in"], right_maxes=["disk_io"]
        )
        net_disk = net_disk.groupBy("server_id").agg(to_cents(F.max("net_in_max")).alias("max_net_in"), to_cents(F.max("disk_io_max")).alias("max_disk_io"))
        found = servers.join(cpu_mem, "server_id", "left").join(net_disk, "server_id", "left")
        alert = lambda window, rule: F.when(F.col(window).isNotNull(), classify(rule))
        return found.select(
            "server_id", "last_seen", "cpu_mem_window", "avg_cpu", "avg_mem", alert("cpu_mem_window", CPU_MEM_RULE).alias("cpu_mem_alert"),
            "net_disk_window", "max_net_in", "max_disk_io", alert("net_disk_window", NET_DISK_RULE).alias("net_disk_alert"),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """The status after the latest batch, with how far each server lies behind the one seen last."""
        status = self.status.latest(spark)
        latest = status.agg(F.max("last_seen")).scalar()
        time: dict[str, Column] = {c: micros_to_ntz(c).alias(c) for c in ("last_seen", "cpu_mem_window", "net_disk_window")}
        behind = ((latest - F.col("last_seen")) / 1_000_000).alias("behind_seconds")
        columns = [time.get(c, F.col(c)) for c in status.columns]
        return status.select(*columns[:2], behind, *columns[2:])
