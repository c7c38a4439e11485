"""Analytics over the rows of the two alert reports.

All of these start from a report *frame* (real ``timestamp_ntz`` window
bounds). A frame has one row per server and window, so per-server windows
are bounded by the time span divided by the slide, not by how many samples a
host sends: ordering a server's windows in one task stays cheap even for the
busiest host.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostpulse.functions.clock import event_time_on_arrival_day, format_clock, utc_instant
from hostpulse.functions.messages import STATUS_OK, decode_messages
from hostpulse.functions.parsing import clock_micros
from hostpulse.model import CPU, CPU_MEM_RULE, MEM, NET_DISK_RULE
from hostpulse.operators import reports as R
from hostpulse.operators.alerts import sorted_report
from hostpulse.operators.ordering import running_total, top_n
from hostpulse.operators.samples import typed_samples
from hostpulse.operators.sequences import join_null_safe
from hostpulse.plans.reports import cpu_mem_frame, host_metrics_cpu_mem_frame, host_metrics_net_disk_frame, net_disk_frame, stored_cpu_mem_frame
from hostpulse.session import new_work_dir
from hostpulse.sources import tables
from hostpulse.sources.files import read_or_empty



def _step() -> Column:
    """The slide between consecutive report windows."""
    return F.expr("INTERVAL 10 SECONDS")


def server_alert_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports side by side per server and window (full outer join)."""
    cm = cpu_mem_frame(spark, data_dir).select(
        "server_id", "window_start", F.col("window_end").alias("_end_cm"), "avg_cpu", "avg_mem", F.col("alert").alias("cpu_mem_alert")
    )
    nd = net_disk_frame(spark, data_dir).select(
        "server_id", "window_start", F.col("window_end").alias("_end_nd"), "max_net_in", "max_disk_io", F.col("alert").alias("net_disk_alert")
    )
    j = cm.join(nd, ["server_id", "window_start"], "full_outer")
    return j.select(
        "server_id",
        format_clock("window_start").alias("window_start"),
        format_clock(F.coalesce("_end_cm", "_end_nd")).alias("window_end"),
        "avg_cpu",
        "avg_mem",
        "cpu_mem_alert",
        "max_net_in",
        "max_disk_io",
        "net_disk_alert",
    )


def _with_previous_window(frame: DataFrame) -> DataFrame:
    """Each row with the alert of the same server's window 10 seconds earlier (null if none)."""
    w = Window.partitionBy("server_id").orderBy("window_start")
    prev_start = F.lag("window_start").over(w)
    prev_alert = F.lag("alert").over(w)
    adjacent = prev_start == F.col("window_start") - _step()
    return frame.withColumn("prev_alert", F.when(adjacent, prev_alert))


def _episodes(frame: DataFrame, first: str, second: str) -> DataFrame:
    frame = _with_previous_window(frame)
    starts = F.when(F.col("prev_alert").isNull() | (F.col("prev_alert") != F.col("alert")), 1).otherwise(0)
    w = Window.partitionBy("server_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    runs = frame.withColumn("_run", F.sum(starts).over(w)).where(F.col("alert") != "")
    return runs.groupBy("server_id", "_run", "alert").agg(
        F.min("window_start").alias("_first"),
        F.max("window_end").alias("_last"),
        F.count(F.lit(1)).alias("windows"),
        F.max(first).alias("_p1"),
        F.max(second).alias("_p2"),
    ).select(
        "server_id",
        "alert",
        format_clock("_first").alias("first_start"),
        format_clock("_last").alias("last_end"),
        "windows",
        F.col("_p1").alias(f"peak_{first.split('_', 1)[1]}"),
        F.col("_p2").alias(f"peak_{second.split('_', 1)[1]}"),
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive CPU/memory windows with the same non-empty alert, per server."""
    return _episodes(cpu_mem_frame(spark, data_dir), "avg_cpu", "avg_mem")


def net_disk_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive network/disk windows with the same non-empty alert, per server."""
    return _episodes(net_disk_frame(spark, data_dir), "max_net_in", "max_disk_io")


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each CPU/memory label is followed by a different one on the next window."""
    frame = _with_previous_window(cpu_mem_frame(spark, data_dir))
    changed = frame.where(F.col("prev_alert").isNotNull() & (F.col("prev_alert") != F.col("alert")))
    return changed.groupBy(F.col("prev_alert").alias("from_alert"), F.col("alert").alias("to_alert")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def host_flapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and hour: CPU/memory windows and how many of them change the label of the window before."""
    frame = _with_previous_window(cpu_mem_frame(spark, data_dir))
    changed = F.coalesce(F.col("prev_alert") != F.col("alert"), F.lit(False))
    hours = frame.groupBy("server_id", F.date_trunc("hour", "window_start").cast("timestamp_ntz").alias("hour_start"))
    counted = hours.agg(F.count(F.lit(1)).alias("windows"), F.count_if(changed).alias("changes"))
    return counted.select("server_id", format_clock("hour_start").alias("hour_start"), "windows", "changes")


def _report_differences(landed: DataFrame, direct: DataFrame, rule, name: str) -> DataFrame:
    def side(frame: DataFrame, prefix: str) -> DataFrame:
        values = F.struct(F.col(rule.first).alias("first"), F.col(rule.second).alias("second"), "alert")
        return frame.select("server_id", "window_start", values.alias(prefix))

    both = join_null_safe(side(landed, "landed"), side(direct, "direct"), ["server_id", "window_start"], "left").unionByName(
        join_null_safe(side(direct, "direct"), side(landed, "landed"), ["server_id", "window_start"], "left_anti"), allowMissingColumns=True
    )
    found = F.when(F.col("direct").isNull(), "landed").when(F.col("landed").isNull(), "direct").otherwise("both")
    values = [F.col(f"{s}.{v}").alias(f"{s}_{v}") for v in ("first", "second", "alert") for s in ("landed", "direct")]
    return both.where(~F.col("landed").eqNullSafe(F.col("direct"))).select(
        F.lit(name).alias("report"), "server_id", "window_start", found.alias("found_in"), *values
    )


def landed_vs_direct_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report windows that the message hop has changed: reports from the landed files against the samples as sent."""
    cpu_mem = _report_differences(
        cpu_mem_frame(spark, data_dir), host_metrics_cpu_mem_frame(spark, data_dir, "sent_metrics"), CPU_MEM_RULE, "cpu_mem"
    )
    return cpu_mem.unionByName(
        _report_differences(net_disk_frame(spark, data_dir), host_metrics_net_disk_frame(spark, data_dir, "sent_metrics"), NET_DISK_RULE, "net_disk")
    )


def _label_count_columns(alert: Column, rule) -> list[Column]:
    return [
        F.count_if(alert == F.lit(rule.both_label)).alias("both"),
        F.count_if(alert == F.lit(rule.first_label)).alias("cpu_only"),
        F.count_if(alert == F.lit(rule.second_label)).alias("mem_only"),
        F.count_if(alert == F.lit("")).alias("quiet"),
    ]


def fleet_stress_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window start: servers carrying each CPU/memory label."""
    frame = cpu_mem_frame(spark, data_dir)
    g = frame.groupBy("window_start").agg(F.count(F.lit(1)).alias("servers"), *_label_count_columns(F.col("alert"), CPU_MEM_RULE))
    return g.select(format_clock("window_start").alias("window_start"), "servers", "both", "cpu_only", "mem_only", "quiet")


def server_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: windows and alerting windows in each report and the overall alerting share."""
    cm = cpu_mem_frame(spark, data_dir).select("server_id", F.lit(1).alias("cm"), F.lit(0).alias("nd"), "alert")
    nd = net_disk_frame(spark, data_dir).select("server_id", F.lit(0).alias("cm"), F.lit(1).alias("nd"), "alert")
    u = cm.unionByName(nd)
    loud = F.col("alert") != ""
    g = u.groupBy("server_id").agg(
        F.sum("cm").cast("bigint").alias("cpu_mem_windows"),
        F.count_if((F.col("cm") == 1) & loud).alias("cpu_mem_alerts"),
        F.sum("nd").cast("bigint").alias("net_disk_windows"),
        F.count_if((F.col("nd") == 1) & loud).alias("net_disk_alerts"),
    )
    share = (F.col("cpu_mem_alerts") + F.col("net_disk_alerts")) / (F.col("cpu_mem_windows") + F.col("net_disk_windows"))
    return g.withColumn("alert_share", share.cast("double"))


def top_alerting_servers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` servers with the most alerting CPU/memory windows."""
    frame = cpu_mem_frame(spark, data_dir)
    per = frame.groupBy("server_id").agg(F.count_if(F.col("alert") != "").alias("alerting"), F.count(F.lit(1)).alias("windows"))
    ranked = top_n(per.where(F.col("alerting") >= 1), [F.col("alerting").desc(), F.col("server_id").asc()], n)
    return ranked.select("rank", "server_id", "alerting", "windows")


# Threshold grid of the sweep: CPU and memory thresholds, in percent.
SWEEP_CPU = ("85.00", "87.50", "90.00", "90.73", "92.50", "95.00")
SWEEP_MEM = ("70.00", "75.00", "77.73", "80.00", "85.00")


def threshold_sweep(spark: SparkSession, data_dir: str, cpu_grid=SWEEP_CPU, mem_grid=SWEEP_MEM) -> DataFrame:
    """CPU/memory label counts for every pair of a threshold grid.

    Every report row is labelled under each grid pair by exploding a literal
    array of the pairs; the partial aggregate leaves at most one row per pair
    and label per task before the shuffle. No join is involved.
    """
    frame = cpu_mem_frame(spark, data_dir).select("avg_cpu", "avg_mem")
    grid = F.array(
        *[
            F.struct(F.lit(Decimal(c)).cast("decimal(6,2)").alias("cpu_threshold"), F.lit(Decimal(m)).cast("decimal(6,2)").alias("mem_threshold"))
            for c in cpu_grid
            for m in mem_grid
        ]
    )
    exploded = frame.select("avg_cpu", "avg_mem", F.inline(grid))
    a, b = F.col("avg_cpu"), F.col("avg_mem")
    t1, t2 = F.col("cpu_threshold"), F.col("mem_threshold")
    label = (
        F.when((a > t1) & (b > t2), F.lit("both"))
        .when((a > t1) & (b <= t2), F.lit("cpu_only"))
        .when((a <= t1) & (b > t2), F.lit("mem_only"))
        .otherwise(F.lit("quiet"))
    )
    g = exploded.groupBy("cpu_threshold", "mem_threshold").agg(
        *[F.count_if(label == F.lit(k)).alias(k) for k in ("both", "cpu_only", "mem_only", "quiet")]
    )
    pairs = spark.createDataFrame(
        [(Decimal(c), Decimal(m)) for c in cpu_grid for m in mem_grid], "cpu_threshold decimal(6,2), mem_threshold decimal(6,2)"
    )
    return pairs.join(g, ["cpu_threshold", "mem_threshold"], "left").fillna(0, ["both", "cpu_only", "mem_only", "quiet"])


def _value_counts(frame: DataFrame, rule) -> DataFrame:
    """``(measure, v, n)``: in how many windows of a report each value of its two measures occurs."""
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).alias("v")) for c in (rule.first, rule.second)]
    return frame.select(F.inline(F.array(*values))).where("v IS NOT NULL").groupBy("measure", "v").agg(F.count(F.lit(1)).alias("n"))


def alert_rate_threshold_search(spark: SparkSession, data_dir: str, rate: float = 0.05) -> DataFrame:
    """Per alerting measure, the lowest cent threshold that at most ``rate`` of report windows exceed.

    With ``k = floor(rate * windows)`` the answer is the ``(k+1)``-th largest
    value: any lower cent leaves ``k+1`` values above it. Values are counted per
    cent, and a running total from the largest down tells how many windows
    exceed each.
    """
    counts = _value_counts(stored_cpu_mem_frame(spark, data_dir), CPU_MEM_RULE).unionByName(
        _value_counts(net_disk_frame(spark, data_dir), NET_DISK_RULE)
    )
    ranked = running_total(counts, ["measure", F.col("v").desc()], "n", "_upto")
    # One row per measure: bounded by the four measures, so broadcasting is safe.
    per = ranked.groupBy("measure").agg(F.sum("n").alias("windows"), F.min(F.col("_upto") - F.col("n")).alias("_before"))
    above = F.col("_upto") - F.col("n") - F.col("_before")
    allowed = F.floor(F.col("windows") * F.lit(rate))
    ranked = ranked.join(F.broadcast(per), "measure").withColumn("breaching", above)
    return ranked.where((F.col("breaching") <= allowed) & (F.col("breaching") + F.col("n") > allowed)).select(
        "measure", F.col("v").cast("decimal(18,2)").alias("threshold"), "windows", "breaching"
    )


def per_server_baseline_alerts(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """CPU/memory windows whose CPU average exceeds the server's mean by ``sigmas`` population deviations."""
    frame = cpu_mem_frame(spark, data_dir)
    w = Window.partitionBy("server_id")
    x = F.col("avg_cpu").cast("double")
    stats = frame.withColumn("server_mean", F.avg(x).over(w)).withColumn("server_sd", F.stddev_pop(x).over(w))
    hit = (F.col("server_sd") > 0) & (x > F.col("server_mean") + F.lit(sigmas) * F.col("server_sd"))
    return stats.where(hit).select(
        "server_id", format_clock("window_start").alias("window_start"), "avg_cpu", "server_mean", "server_sd"
    )


def learned_alert_thresholds(
    spark: SparkSession, data_dir: str, train_before: str = "20:00:00", quantile: float = 0.99, min_values: int = 30
) -> DataFrame:
    """Per-server CPU thresholds learned from early windows, applied to the later ones.

    The threshold is the nearest-rank ``quantile`` of a server's training
    averages (rank ``ceil(q * n)``); servers with fewer than ``min_values``
    training values get none.
    """
    frame = cpu_mem_frame(spark, data_dir)
    clock = F.date_format("window_start", "HH:mm:ss")
    train = frame.where((clock < F.lit(train_before)) & F.col("avg_cpu").isNotNull())
    w = Window.partitionBy("server_id")
    ranked = train.select(
        "server_id",
        "avg_cpu",
        F.row_number().over(w.orderBy("avg_cpu")).alias("_r"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    pick = F.ceil(F.col("_n") * F.lit(quantile))
    learned = ranked.where((F.col("_n") >= min_values) & (F.col("_r") == pick)).select(
        "server_id", F.col("avg_cpu").alias("learned_threshold")
    )
    test = frame.where(clock >= F.lit(train_before))
    return test.join(learned, "server_id").select(
        "server_id",
        format_clock("window_start").alias("window_start"),
        "avg_cpu",
        "learned_threshold",
        F.coalesce(F.col("avg_cpu") > F.col("learned_threshold"), F.lit(False)).alias("breach"),
    )


def cpu_mem_correlation_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, the Pearson correlation of CPU and memory over joined pairs."""
    return pair_correlation(tables.landed(spark, data_dir, "cpu"), tables.landed(spark, data_dir, "mem"))


def pair_correlation(cpu_raw: DataFrame, mem_raw: DataFrame) -> DataFrame:
    """``server_id, pairs, correlation`` over the pairs of two family tables.

    Each key is reduced to the count, mean and variance of either side, so
    repeated keys never expand into their ``m * n`` pairs. Deviations are taken
    from the server's means, in units of its range, so that neither tiny nor
    huge measures lose their digits. A constant side is told by its minimum and
    maximum rather than by a rounded variance.
    """
    cpu = typed_samples(cpu_raw, ["cpu_pct"], "double").withColumnRenamed("cpu_pct", "x")
    mem = typed_samples(mem_raw, ["mem_pct"], "double").withColumnRenamed("mem_pct", "y")
    moments = [c for v in ("x", "y") for c in (F.count(v).alias(f"n{v}"), F.avg(v).alias(f"mean_{v}"), F.var_pop(v).alias(f"var_{v}"), F.min(v).alias(f"min_{v}"), F.max(v).alias(f"max_{v}"))]
    keys = cpu.unionByName(mem, allowMissingColumns=True).groupBy("server_id", "ts").agg(*moments).where("nx > 0 AND ny > 0")
    keys = keys.withColumn("n", F.col("nx") * F.col("ny"))
    centres = [
        c
        for v in ("x", "y")
        for c in ((F.sum(F.col("n") * F.col(f"mean_{v}")) / F.sum("n")).alias(f"centre_{v}"), (F.max(f"max_{v}") - F.min(f"min_{v}")).alias(f"range_{v}"))
    ]
    servers = keys.groupBy("server_id").agg(F.sum("n").alias("pairs"), *centres)

    from_centre = {v: (F.col(f"mean_{v}") - F.col(f"centre_{v}")) / F.col(f"range_{v}") for v in ("x", "y")}
    within = {v: F.col(f"var_{v}") / F.col(f"range_{v}") / F.col(f"range_{v}") for v in ("x", "y")}
    spread = [F.sum(F.col("n") * (within[v] + from_centre[v] * from_centre[v])).alias(f"s{v}{v}") for v in ("x", "y")]
    varied = keys.join(servers.where("range_x > 0 AND range_y > 0"), "server_id")
    sums = varied.groupBy("server_id").agg(F.sum(F.col("n") * from_centre["x"] * from_centre["y"]).alias("sxy"), *spread)
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    return servers.join(sums, "server_id", "left").select("server_id", "pairs", F.when(F.col("sxy").isNotNull(), correlation).alias("correlation"))


def decoded_cpu_mem_table(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Decodable topic-cpu and topic-mem messages, decoded once and written below ``work``.

    Later steps read this table instead of parsing the JSON again; the write
    also cuts the lineage of the multi-step jobs that use it.
    """
    path = os.path.join(work, "decoded")
    decoded = decode_messages(tables.topic_log(spark, data_dir).where(F.col("topic").isin(CPU.topic, MEM.topic)))
    cols = ["topic", "kafka_partition", "kafka_offset", "arrived_at", "status", "ts", "server_id", "cpu_pct", "mem_pct"]
    decoded.select(*cols).write.mode("overwrite").parquet(path)
    schema = (
        "topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp, status string, "
        "ts string, server_id string, cpu_pct double, mem_pct double"
    )
    return read_or_empty(spark, path, schema)


def _topic_cpu_mem(decoded: DataFrame):
    """Decoded cpu and mem messages as text family tables (measures as their shortest decimal text)."""
    ok = decoded.where(F.col("status") == STATUS_OK)
    cpu = ok.where(F.col("topic") == CPU.topic).select("ts", "server_id", F.col("cpu_pct").cast("string").alias("cpu_pct"))
    mem = ok.where(F.col("topic") == MEM.topic).select("ts", "server_id", F.col("mem_pct").cast("string").alias("mem_pct"))
    return cpu, mem


def topic_cpu_mem_frame(decoded: DataFrame) -> DataFrame:
    """The CPU/memory report frame over decoded topic-cpu and topic-mem messages."""
    cpu, mem = _topic_cpu_mem(decoded)
    return R.cpu_mem_frame(cpu, mem)


def upsert_alert_report(spark: SparkSession, data_dir: str, first_run_before: str = "2026-05-14 20:00:00") -> DataFrame:
    """Keep a stored CPU/memory report current by merging the windows new messages change.

    Run 1 stores the report over messages that arrived before
    ``first_run_before`` (UTC). Run 2 finds the server windows touched by later
    messages, or trimmed by the first run only, recomputes those from all messages, and writes the stored
    rows outside them plus the recomputed ones as the next table version. The
    global first-pair trim is re-applied so rows it newly excludes go too.
    Counts of inserted, updated and deleted windows are kept beside the table.
    """
    work = new_work_dir(spark, "upsert_report")
    decoded = decoded_cpu_mem_table(spark, data_dir, work)
    cut = utc_instant(first_run_before)
    v1, v2 = os.path.join(work, "report_v1"), os.path.join(work, "report_v2")
    topic_cpu_mem_frame(decoded.where(F.col("arrived_at") < cut)).write.mode("overwrite").parquet(v1)
    stored = spark.read.parquet(v1)

    # Windows touched by the new messages: every window holding a new sample time.
    new = typed_samples(decoded.where(~(F.col("arrived_at") < cut)).where(F.col("status") == STATUS_OK).select("ts", "server_id"), [])
    touched = (
        new.select("server_id", F.window("ts", "30 seconds", "10 seconds").start.alias("window_start"))
    )
    cpu, mem = _topic_cpu_mem(decoded)
    pairs = R.cpu_mem_pairs(cpu, mem)
    # A late message can move the earliest pair back. Windows that the first run
    # trimmed then belong to the report, whichever server they are of.
    first_run = R.cpu_mem_pairs(*_topic_cpu_mem(decoded.where(F.col("arrived_at") < cut)))
    first_before = first_run.select(F.min("ts")).scalar()
    early = pairs.where(F.col("ts") < first_before + F.expr("INTERVAL 30 SECONDS"))
    reopened = early.select("server_id", F.window("ts", "30 seconds", "10 seconds").start.alias("window_start"))
    touched = touched.unionByName(reopened.where(F.col("window_start") < first_before)).distinct()
    # A touched window needs every pair in its three 10-second buckets.
    buckets = touched.select(
        "server_id", F.explode(F.array(*[F.col("window_start") + F.expr(f"INTERVAL {s} SECONDS") for s in (0, 10, 20)])).alias("_b")
    ).distinct()
    keyed = pairs.withColumn("_b", F.window("ts", "10 seconds").start).join(buckets, ["server_id", "_b"], "left_semi").drop("_b")
    first = pairs.select(F.min("ts")).scalar()
    fresh = (
        R.mean_frame(keyed, CPU_MEM_RULE, trim_to_first=False)
        .join(touched, ["server_id", "window_start"], "left_semi")
        .where(F.col("window_start") >= first)
    )
    kept = stored.join(touched, ["server_id", "window_start"], "left_anti").where(F.col("window_start") >= first)
    kept.unionByName(fresh).write.mode("overwrite").parquet(v2)

    result = spark.read.parquet(v2)
    changes = (
        stored.alias("o")
        .join(result.alias("n"), ["server_id", "window_start"], "full_outer")
        .agg(
            F.count_if(F.col("o.alert").isNull() & F.col("n.alert").isNotNull()).alias("inserted"),
            F.count_if(
                F.col("o.alert").isNotNull()
                & F.col("n.alert").isNotNull()
                & ~(
                    F.col("o.avg_cpu").eqNullSafe(F.col("n.avg_cpu"))
                    & F.col("o.avg_mem").eqNullSafe(F.col("n.avg_mem"))
                    & (F.col("o.alert") == F.col("n.alert"))
                )
            ).alias("updated"),
            F.count_if(F.col("o.alert").isNotNull() & F.col("n.alert").isNull()).alias("deleted"),
        )
    )
    changes.write.mode("overwrite").json(os.path.join(work, "merge_counts"))
    return sorted_report(result, CPU_MEM_RULE)


def late_data_report_corrections(spark: SparkSession, data_dir: str, lateness_seconds: int = 30) -> DataFrame:
    """CPU/memory windows that differ between the on-time report and the final one.

    A message is late when it arrived more than ``lateness_seconds`` after its
    event time (clock time on the UTC date of arrival). The on-time report uses
    the other messages, the final report all of them.
    """
    decoded = decoded_cpu_mem_table(spark, data_dir, new_work_dir(spark, "late_data_corrections"))
    us = clock_micros("ts")
    late = (F.unix_micros("arrived_at") - F.unix_micros(event_time_on_arrival_day(us, "arrived_at"))) > lateness_seconds * 1_000_000
    on_time = topic_cpu_mem_frame(decoded.where(~F.coalesce(late, F.lit(False))))
    final = topic_cpu_mem_frame(decoded)
    o = on_time.select("server_id", "window_start", F.col("avg_cpu").alias("on_time_avg_cpu"), F.col("avg_mem").alias("on_time_avg_mem"), F.col("alert").alias("on_time_alert"))
    f = final.select("server_id", "window_start", F.col("avg_cpu").alias("final_avg_cpu"), F.col("avg_mem").alias("final_avg_mem"), F.col("alert").alias("final_alert"))
    j = o.join(f, ["server_id", "window_start"], "full_outer")
    same = (
        F.col("on_time_alert").isNotNull()
        & F.col("final_alert").isNotNull()
        & F.col("on_time_avg_cpu").eqNullSafe(F.col("final_avg_cpu"))
        & F.col("on_time_avg_mem").eqNullSafe(F.col("final_avg_mem"))
        & (F.col("on_time_alert") == F.col("final_alert"))
    )
    return j.where(~same).select(
        "server_id",
        format_clock("window_start").alias("window_start"),
        "on_time_avg_cpu",
        "final_avg_cpu",
        "on_time_avg_mem",
        "final_avg_mem",
        "on_time_alert",
        "final_alert",
    )

