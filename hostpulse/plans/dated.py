"""Jobs over exports and logs with full timestamps, which span several days.

Windows run across midnight and days stay apart; each result row carries its
``day`` beside the clock text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostpulse.functions.clock import format_clock
from hostpulse.functions.messages import STATUS_OK, decode_messages
from hostpulse.functions.numeric import half_up_mean, to_cents
from hostpulse.functions.parsing import parse_decimal, parse_double, parse_timestamp
from hostpulse.model import CPU, CPU_MEM_RULE, MEASURES, MEM, NET_DISK_RULE, WIDE_COLUMNS, Family
from hostpulse.operators import reports as R
from hostpulse.operators import windows as W
from hostpulse.operators.alerts import classify
from hostpulse.operators.samples import typed_samples
from hostpulse.plans.reports import from_first_sample, write_report
from hostpulse.session import new_work_dir
from hostpulse.sources import tables
from hostpulse.sources.files import read_or_empty

_HISTORY_SCHEMA = (
    "day date, ts timestamp_ntz, server_id string, " + ", ".join(f"{m} double" for m in MEASURES) + ", copies bigint"
)


def _dated_rows(frame: DataFrame) -> DataFrame:
    """A window frame with its bounds as the start's day and two clock texts."""
    values = [c for c in frame.columns if c not in ("server_id", "window_start", "window_end")]
    return frame.select(
        "server_id",
        F.to_date("window_start").alias("day"),
        format_clock("window_start").alias("window_start"),
        format_clock("window_end").alias("window_end"),
        *values,
    )


_SUMS, _MAXES = ["cpu_pct", "mem_pct"], ["net_in", "disk_io"]


def _dated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_samples(tables.read_table(spark, data_dir, "dated_metrics"), _SUMS + _MAXES, parse_time=parse_timestamp)


def _both_reports(samples: DataFrame, ordered: bool = False) -> DataFrame:
    """Both reports' values and labels for every server and window of ``samples``; ``ordered`` sorts by server and time."""
    windows = W.sliding_aggregate(W.self_pair_summary(samples, _SUMS, _MAXES), _SUMS, _MAXES)
    # Sorted before the values are worked out, as a sort runs all below it twice.
    values = (windows.orderBy("server_id", "window_start") if ordered else windows).select(
        "server_id",
        "window_start",
        "window_end",
        half_up_mean(F.col("cpu_pct_sum"), F.col("cpu_pct_cnt")).alias("avg_cpu"),
        half_up_mean(F.col("mem_pct_sum"), F.col("mem_pct_cnt")).alias("avg_mem"),
        to_cents(F.col("net_in_max")).alias("max_net_in"),
        to_cents(F.col("disk_io_max")).alias("max_disk_io"),
    )
    return values.select(
        "server_id",
        "window_start",
        "window_end",
        "avg_cpu",
        "avg_mem",
        classify(CPU_MEM_RULE).alias("cpu_mem_alert"),
        "max_net_in",
        "max_disk_io",
        classify(NET_DISK_RULE).alias("net_disk_alert"),
    )


def multi_day_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports' values and labels for every server and window of the dated export, from its first sample on."""
    samples = _dated_samples(spark, data_dir)
    return W.trim_before_first(_both_reports(samples), samples)


def multi_day_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both alert reports over an export of several days, with windows across midnight, written as CSV."""
    frame = from_first_sample(_dated_samples(spark, data_dir), lambda s: _both_reports(s, ordered=True))
    return write_report(spark, _dated_rows(frame), "multi_day_alert_report")


def day_over_day_alert_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and day: the share of windows that alert in either report, and its change from the day before."""
    alerts = (F.col("cpu_mem_alert") != "") | (F.col("net_disk_alert") != "")
    days = multi_day_frame(spark, data_dir).groupBy("server_id", F.to_date("window_start").alias("day"))
    shares = days.agg(F.count("*").alias("windows"), F.count_if(alerts).alias("alerting"))
    shares = shares.withColumn("alert_share", F.col("alerting") / F.col("windows"))
    by_day = Window.partitionBy("server_id").orderBy("day")
    yesterday = F.lag("day").over(by_day) == F.date_sub("day", 1)
    shares = shares.withColumn("previous_share", F.when(yesterday, F.lag("alert_share").over(by_day)))
    return shares.withColumn("share_change", F.col("alert_share") - F.col("previous_share"))


def recurring_alerts(spark: SparkSession, data_dir: str, slot_minutes: int = 10) -> DataFrame:
    """Per server, alerts that return in the same slot of the clock on two or more days: load to expect, not incidents."""
    slot = F.floor(F.pmod(F.unix_timestamp("window_start"), F.lit(86_400)) / (slot_minutes * 60))
    # One row per server, slot and day, however many windows it has.
    days = multi_day_frame(spark, data_dir).groupBy("server_id", slot.alias("slot"), F.to_date("window_start").alias("day")).agg(
        F.array_union(F.collect_set("cpu_mem_alert"), F.collect_set("net_disk_alert")).alias("alerts")
    )
    # The empty label stands for each day reported.
    labels = days.select("server_id", "slot", F.explode(F.array_union("alerts", F.array(F.lit("")))).alias("alert"))
    counts = labels.groupBy("server_id", "slot").agg(F.count_if(F.col("alert") == "").alias("days_reported"), F.collect_list(F.nullif("alert", F.lit(""))).alias("all"))
    alerts = counts.select("server_id", "slot", "days_reported", F.explode("all").alias("alert"))
    found = alerts.groupBy("server_id", "slot", "days_reported", "alert").agg(F.count("*").alias("days_alerting")).where("days_alerting > 1")
    start = F.timestamp_add("MINUTE", F.col("slot") * slot_minutes, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return found.select(
        "server_id", format_clock(start).alias("slot_start"), "alert", "days_alerting", "days_reported", (F.col("days_alerting") / F.col("days_reported")).alias("alert_share")
    )


def quiet_periods(windows: DataFrame) -> DataFrame:
    """Per server, the maximal stretches of its span that no alerting window covers, numbered from the longest.

    ``windows`` has ``server_id, window_start, window_end`` and a boolean
    ``alerting``; windows are of one length. The span of a server runs from its
    first window's start to its last one's end. ``observed_seconds`` is the part
    of a stretch that the server's windows cover: much less than the whole tells
    a silent host from a calm one.
    """
    in_order = Window.partitionBy("server_id").orderBy("window_start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    seconds = lambda a, b: F.timestamp_diff("SECOND", a, b)
    start, end = F.col("window_start"), F.col("window_end")
    # Seconds that windows cover up to this one's end, overlaps counted once.
    news = windows.withColumn("gain", seconds(F.greatest(start, F.lag("window_end").over(in_order)), end))
    covered = news.withColumn("covered", F.sum("gain").over(in_order))
    marked = covered.select(
        "*",
        F.min("window_start").over(in_order).alias("span_start"),
        F.last(F.when(F.col("alerting"), F.struct("window_end", "covered")), ignorenulls=True).over(earlier).alias("alert"),
        F.lead("window_start").over(in_order).isNull().alias("is_last"),
    )
    since, before = F.coalesce("alert.window_end", "span_start"), F.coalesce("alert.covered", F.lit(0))
    stretch = lambda a, b, observed: F.struct(a.alias("quiet_from"), b.alias("quiet_until"), observed.alias("observed_seconds"))
    until_alert = F.when(F.col("alerting"), stretch(since, start, F.col("covered") - seconds(start, end) - before))
    until_end = F.when(F.col("is_last") & ~F.col("alerting"), stretch(since, end, F.col("covered") - before))
    found = marked.select("server_id", F.coalesce(until_alert, until_end).alias("quiet")).where("quiet.quiet_from < quiet.quiet_until")
    found = found.select("server_id", "quiet.*").withColumn("quiet_seconds", seconds(F.col("quiet_from"), F.col("quiet_until")))
    longest = Window.partitionBy("server_id").orderBy(F.desc("quiet_seconds"), "quiet_from")
    return found.select(
        "server_id", "quiet_from", "quiet_until", "quiet_seconds", "observed_seconds", F.row_number().over(longest).cast("bigint").alias("length_rank")
    )


def host_quiet_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, the stretches without an alert in either report, longest first, to pick maintenance windows."""
    alerting = (F.col("cpu_mem_alert") != "") | (F.col("net_disk_alert") != "")
    return quiet_periods(multi_day_frame(spark, data_dir).select("server_id", "window_start", "window_end", alerting.alias("alerting")))


def _distinct_samples(log: DataFrame, family: Family) -> DataFrame:
    """The samples that a family's messages carry, each once however often it was sent."""
    decoded = decode_messages(log.where(F.col("topic") == family.topic), parse_measure=parse_decimal)
    samples = decoded.where(F.col("status") == STATUS_OK).select(parse_timestamp("ts").alias("ts"), "server_id", *family.measures)
    return samples.where(F.col("ts").isNotNull() & F.col("server_id").isNotNull()).distinct()


def retry_free_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CPU/memory report straight from a message log, each sample counted once despite retries, written as CSV."""
    log = tables.read_table(spark, data_dir, "retry_log")
    cpu, mem = _distinct_samples(log, CPU), _distinct_samples(log, MEM)
    pairs = W.pair_summary(cpu, mem, left_sums=["cpu_pct"], right_sums=["mem_pct"])
    frame = from_first_sample(pairs, lambda p: R.mean_frame(p, trim_to_first=False, ordered=True))
    return write_report(spark, _dated_rows(frame), "retry_free_alert_report")


def update_sample_history(spark: SparkSession, export: DataFrame, folder: str) -> None:
    """Add a wide export with full timestamps to the sample history below ``folder``.

    ``history`` holds each distinct valid sample once, stored by day, with
    ``copies``, the most rows that one export had of it: exporting the same rows
    again changes nothing. Only the days in the export are rewritten.
    ``quarantine`` holds the latest export's failing rows as they came, with the
    first reason that applies: 'bad_ts', 'null_server' or 'bad_measure'.
    """
    history, quarantine = os.path.join(folder, "history"), os.path.join(folder, "quarantine")
    texts = F.struct(*WIDE_COLUMNS).alias("texts")
    typed = export.select(texts, parse_timestamp("ts").alias("ts"), "server_id", *[parse_double(m).alias(m) for m in MEASURES])
    reason = (
        F.when(F.col("ts").isNull(), "bad_ts")
        .when(F.col("server_id").isNull(), "null_server")
        .when(F.array_contains(F.array(*[F.col(m).isNull() for m in MEASURES]), True), "bad_measure")
    )
    checked = typed.withColumn("reason", reason)
    checked.where("reason is not null").select("texts.*", "reason").write.mode("overwrite").parquet(quarantine)

    sample = ["day", "ts", "server_id", *MEASURES]
    found = checked.where("reason is null").withColumn("day", F.to_date("ts")).groupBy(*sample).agg(F.count("*").alias("copies"))
    stored = read_or_empty(spark, history, _HISTORY_SCHEMA)
    stored = stored.join(found.select("day").distinct(), "day", "left_semi")
    merged = found.unionByName(stored).groupBy(*sample).agg(F.max("copies").alias("copies"))
    # Checkpointed, since the write replaces files that it was computed from;
    # in time order, so that each task writes to few days.
    merged.checkpoint().repartitionByRange("day", "ts", "server_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(history)


def read_sample_history(spark: SparkSession, folder: str) -> DataFrame:
    """The samples that :func:`update_sample_history` stored below ``folder``."""
    return read_or_empty(spark, os.path.join(folder, "history"), _HISTORY_SCHEMA).select("day", "ts", "server_id", *MEASURES, "copies")


def daily_sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting sample history of a multi-day export: valid, typed, each repeated row once, stored by day."""
    folder = new_work_dir(spark, "daily_sample_history")
    update_sample_history(spark, tables.read_table(spark, data_dir, "dated_metrics"), folder)
    return read_sample_history(spark, folder)
