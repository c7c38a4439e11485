"""The two alert reports and their direct variants.

The CPU/memory report joins the landed cpu and mem samples on exact time and
host, average each 30-second window sliding by 10 seconds per server, round
half-up to cents, keep windows from the earliest joined sample on and label
them. The network/disk report takes window peaks of net_in and disk_io instead and
keeps windows starting from 20:54:00 on the clock.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hostpulse.model import CPU_MEM_RULE, NET_DISK_RULE, AlertRule
from hostpulse.operators import reports as R
from hostpulse.operators import windows as W
from hostpulse.operators.alerts import preview, report_rows, sorted_report
from hostpulse.operators.samples import typed_samples
from hostpulse.sources import tables
from hostpulse.session import new_work_dir
from hostpulse.sources.csv_files import report_csv_lines, write_report_csv


def cpu_mem_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsorted CPU/memory report frame over the landed cpu and mem tables."""
    return R.cpu_mem_frame(tables.landed(spark, data_dir, "cpu"), tables.landed(spark, data_dir, "mem"))


def net_disk_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsorted network/disk report frame over the landed net and disk tables."""
    return R.net_disk_frame(tables.landed(spark, data_dir, "net"), tables.landed(spark, data_dir, "disk"))


def from_first_sample(samples: DataFrame, to_frame: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The window frame that ``to_frame`` builds from ``samples``, in its order, without windows that start before the earliest of them.

    Computed right away and kept in the shared checkpoint folder: the earliest
    time is observed while the windows are built, so the samples are read once.
    """
    first = Observation("first sample")
    observed = samples.observe(first, F.min("ts").cast("string").alias("ts"))
    kept = to_frame(observed).checkpoint()
    # Nothing is observed in a plan that adaptive execution has found to be empty.
    return kept if kept.isEmpty() else kept.where(F.col("window_start") >= F.lit(first.get["ts"]).cast("timestamp_ntz"))


def stored_cpu_mem_frame(spark: SparkSession, data_dir: str, rule: AlertRule = CPU_MEM_RULE) -> DataFrame:
    """The rows of ``cpu_mem_frame``, sorted; computed right away, with the landed tables read only once."""
    pairs = R.cpu_mem_pairs(tables.landed(spark, data_dir, "cpu"), tables.landed(spark, data_dir, "mem"))
    return from_first_sample(pairs, lambda p: R.mean_frame(p, rule, trim_to_first=False, ordered=True))


def write_report(spark: SparkSession, report: DataFrame, job: str, single_file: bool = False) -> DataFrame:
    """Write a sorted ``report`` as headed CSV below the shared work folder, and return it, still sorted.

    ``report`` is read twice: pass one that rests on a checkpoint.
    """
    write_report_csv(report, os.path.join(new_work_dir(spark, job), "report"), single_file)
    return report


def cpu_mem_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted CPU/memory report as a lazy plan (nothing runs until an action)."""
    return sorted_report(cpu_mem_frame(spark, data_dir), CPU_MEM_RULE)


def net_disk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted network/disk report as a lazy plan (nothing runs until an action)."""
    return sorted_report(net_disk_frame(spark, data_dir), NET_DISK_RULE)


def cpu_mem_alert_report(spark: SparkSession, data_dir: str, rule: AlertRule = CPU_MEM_RULE, single_file: bool = False) -> DataFrame:
    """CPU/memory report: per-server sliding-window CPU and memory averages with alert labels, written as CSV.

    ``rule`` holds the thresholds; ``single_file`` writes the report as one CSV file.
    """
    return write_report(spark, report_rows(stored_cpu_mem_frame(spark, data_dir, rule), rule), "cpu_mem_alert_report", single_file)


def net_disk_alert_report(spark: SparkSession, data_dir: str, rule: AlertRule = NET_DISK_RULE, single_file: bool = False) -> DataFrame:
    """Network/disk report: per-server sliding-window network-in and disk peaks with alert labels, written as CSV.

    ``rule`` holds the thresholds; ``single_file`` writes the report as one CSV file.
    """
    frame = R.net_disk_frame(tables.landed(spark, data_dir, "net"), tables.landed(spark, data_dir, "disk"), rule, ordered=True)
    return write_report(spark, report_rows(frame, rule).checkpoint(), "net_disk_alert_report", single_file)


def _wide_cpu_mem_pairs(spark: SparkSession, data_dir: str, table: str = "host_metrics") -> DataFrame:
    samples = typed_samples(tables.read_table(spark, data_dir, table), ["cpu_pct", "mem_pct"])
    return W.self_pair_summary(samples, sums=["cpu_pct", "mem_pct"])


def host_metrics_cpu_mem_frame(spark: SparkSession, data_dir: str, table: str = "host_metrics") -> DataFrame:
    """CPU/memory frame straight from a wide export: cpu and mem of one row are partners."""
    return R.mean_frame(_wide_cpu_mem_pairs(spark, data_dir, table), CPU_MEM_RULE)


def host_metrics_cpu_mem_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CPU/memory report straight from the wide export, without the message hop, written as CSV."""
    tasks = W.tasks_for(tables.host_metrics(spark, data_dir))
    frame = from_first_sample(_wide_cpu_mem_pairs(spark, data_dir), lambda p: R.mean_frame(p, trim_to_first=False, ordered=True, tasks=tasks))
    return write_report(spark, report_rows(frame, CPU_MEM_RULE), "host_metrics_cpu_mem_alerts")


def host_metrics_net_disk_frame(spark: SparkSession, data_dir: str, table: str = "host_metrics", ordered: bool = False, tasks: int | None = None) -> DataFrame:
    """Network/disk frame straight from a wide export: window peaks over the kept rows themselves."""
    samples = typed_samples(tables.read_table(spark, data_dir, table), ["net_in", "disk_io"])
    keyed = W.key_summary(samples, maxes=["net_in", "disk_io"])
    return R.peak_frame(keyed, NET_DISK_RULE, ordered=ordered, tasks=tasks)


def host_metrics_net_disk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network/disk report straight from the wide export, written as CSV."""
    tasks = W.tasks_for(tables.host_metrics(spark, data_dir))
    report = report_rows(host_metrics_net_disk_frame(spark, data_dir, ordered=True, tasks=tasks), NET_DISK_RULE)
    return write_report(spark, report.checkpoint(), "host_metrics_net_disk_alerts")


def cpu_mem_alerts_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CPU/memory report with 32-bit float measures, double means and double rounding, as older reports computed."""
    pairs = R.cpu_mem_pairs(tables.landed(spark, data_dir, "cpu"), tables.landed(spark, data_dir, "mem"), "float32")
    return sorted_report(R.float_mean_frame(pairs, CPU_MEM_RULE), CPU_MEM_RULE)


def net_disk_alerts_float64(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network/disk report of an archived day with 64-bit float peaks in ten-digit decimals, as older reports computed."""
    pairs = R.net_disk_pairs(
        tables.read_table(spark, data_dir, "net_archive"), tables.read_table(spark, data_dir, "disk_archive"), "double"
    )
    return sorted_report(R.float_peak_frame(pairs), NET_DISK_RULE)


def cpu_mem_report_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CPU/memory report as the numbered lines of its headed CSV file."""
    return report_csv_lines(cpu_mem_frame(spark, data_dir), CPU_MEM_RULE)


def net_disk_report_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network/disk report as the numbered lines of its headed CSV file."""
    return report_csv_lines(net_disk_frame(spark, data_dir), NET_DISK_RULE)


def cpu_mem_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 rows of the sorted CPU/memory report, numbered from 1."""
    return preview(cpu_mem_frame(spark, data_dir), CPU_MEM_RULE, 50)


def _pairs_bounds(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.agg(
        F.lit(name).alias("pair"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("joined_rows"),
    )


def joined_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest joined sample time and the number of joined pairs, per report."""
    cm = R.cpu_mem_pairs(tables.landed(spark, data_dir, "cpu"), tables.landed(spark, data_dir, "mem"))
    nd = R.net_disk_pairs(tables.landed(spark, data_dir, "net"), tables.landed(spark, data_dir, "disk"))
    return _pairs_bounds(cm, "cpu_mem").unionByName(_pairs_bounds(nd, "net_disk"))


def _label_counts(frame: DataFrame, name: str) -> DataFrame:
    # Per-label counts plus a total row; a global aggregate yields its row even
    # for an empty report, which a rollup would not.
    per_label = frame.groupBy("alert").agg(F.count(F.lit(1)).alias("windows"))
    total = frame.agg(F.count(F.lit(1)).alias("windows")).select(F.lit(None).cast("string").alias("alert"), "windows")
    return per_label.unionByName(total).select(F.lit(name).alias("report"), F.col("alert").alias("label"), "windows")


def alert_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows per alert label in each report, plus each report's total (label null)."""
    return _label_counts(cpu_mem_frame(spark, data_dir), "cpu_mem").unionByName(
        _label_counts(net_disk_frame(spark, data_dir), "net_disk")
    )


def sliding_window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed cpu sample in each of its three overlapping windows."""
    cpu = typed_samples(tables.landed(spark, data_dir, "cpu"), ["cpu_pct"], "double")
    return W.assign_windows(cpu).select("server_id", "ts", "cpu_pct", "window_start", "window_end")


def join_cpu_mem_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of cpu and mem samples on exact time and server; every matching pair is a row."""
    cpu = typed_samples(tables.landed(spark, data_dir, "cpu"), ["cpu_pct"], "double")
    mem = typed_samples(tables.landed(spark, data_dir, "mem"), ["mem_pct"], "double")
    return cpu.join(mem, ["ts", "server_id"], "inner").select("ts", "server_id", "cpu_pct", "mem_pct")


def join_net_disk_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of net and disk samples on exact time and server; net_out is carried along."""
    net = typed_samples(tables.landed(spark, data_dir, "net"), ["net_in", "net_out"], "double")
    disk = typed_samples(tables.landed(spark, data_dir, "disk"), ["disk_io"], "double")
    return net.join(disk, ["ts", "server_id"], "inner").select("ts", "server_id", "net_in", "net_out", "disk_io")
