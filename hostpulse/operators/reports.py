"""The two alert reports as reusable window frames.

A *frame* has ``server_id``, ``window_start`` and ``window_end`` as
``timestamp_ntz``, the two report values and ``alert``. The reports format and
sort a frame; analytics over report rows use the frame directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.numeric import half_up_mean, to_cents
from hostpulse.model import CPU_MEM_RULE, DEFAULT_WINDOW, NET_DISK_CUTOFF, NET_DISK_RULE, AlertRule, SlidingWindow
from hostpulse.operators import windows as W
from hostpulse.operators.alerts import classify
from hostpulse.operators.samples import typed_samples


def cpu_mem_pairs(cpu_raw: DataFrame, mem_raw: DataFrame, precision: str = "decimal") -> DataFrame:
    """Per-key pair aggregates of the cpu and mem families (inner join on server and time)."""
    cpu, mem = typed_samples(cpu_raw, ["cpu_pct"], precision), typed_samples(mem_raw, ["mem_pct"], precision)
    return W.pair_summary(cpu, mem, left_sums=["cpu_pct"], right_sums=["mem_pct"])


def net_disk_pairs(net_raw: DataFrame, disk_raw: DataFrame, precision: str = "decimal") -> DataFrame:
    """Per-key pair aggregates of the net and disk families: peaks of net_in and disk_io."""
    net, disk = typed_samples(net_raw, ["net_in"], precision), typed_samples(disk_raw, ["disk_io"], precision)
    return W.pair_summary(net, disk, left_maxes=["net_in"], right_maxes=["disk_io"])


def _by_server_and_time(windows: DataFrame, ordered: bool) -> DataFrame:
    # A sort runs all below it twice, once to find its ranges; so it comes before the values are worked out.
    return windows.orderBy("server_id", "window_start") if ordered else windows


def mean_frame(
    pairs: DataFrame,
    rule: AlertRule = CPU_MEM_RULE,
    window: SlidingWindow = DEFAULT_WINDOW,
    trim_to_first: bool = True,
    cutoff: str | None = None,
    ordered: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Windowed exact means of cpu_pct and mem_pct over pairs, rounded half-up and labelled.

    ``ordered`` sorts by server and time; ``tasks`` compute the windows.
    """
    agg = W.sliding_aggregate(pairs, sums=["cpu_pct", "mem_pct"], window=window, tasks=tasks)
    if trim_to_first:
        agg = W.trim_before_first(agg, pairs)
    if cutoff is not None:
        agg = W.trim_before_clock(agg, cutoff)
    out = _by_server_and_time(agg, ordered).select(
        "server_id",
        "window_start",
        "window_end",
        half_up_mean(F.col("cpu_pct_sum"), F.col("cpu_pct_cnt")).alias(rule.first),
        half_up_mean(F.col("mem_pct_sum"), F.col("mem_pct_cnt")).alias(rule.second),
    )
    return out.withColumn("alert", classify(rule))


def float_mean_frame(pairs: DataFrame, rule: AlertRule = CPU_MEM_RULE, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Windowed means of 32-bit float measures computed as doubles and rounded as doubles."""
    agg = W.trim_before_first(W.sliding_aggregate(pairs, sums=["cpu_pct", "mem_pct"], window=window), pairs)
    out = agg.select(
        "server_id",
        "window_start",
        "window_end",
        F.round(F.col("cpu_pct_sum") / F.col("cpu_pct_cnt"), 2).alias(rule.first),
        F.round(F.col("mem_pct_sum") / F.col("mem_pct_cnt"), 2).alias(rule.second),
    )
    a, b = F.col(rule.first), F.col(rule.second)
    return out.withColumn("alert", classify(rule, a, b))


def peak_frame(
    keyed: DataFrame,
    rule: AlertRule = NET_DISK_RULE,
    window: SlidingWindow = DEFAULT_WINDOW,
    cutoff: str | None = NET_DISK_CUTOFF,
    trim_to_first: bool = False,
    ordered: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Windowed peaks of net_in and disk_io, rounded half-up to cents and labelled.

    ``ordered`` sorts by server and time; ``tasks`` compute the windows.
    """
    reaching = keyed if cutoff is None else W.reaching_clock(keyed, cutoff, window)
    agg = W.sliding_aggregate(reaching, maxes=["net_in", "disk_io"], window=window, tasks=tasks)
    if cutoff is not None:
        agg = W.trim_before_clock(agg, cutoff)
    if trim_to_first:
        agg = W.trim_before_first(agg, keyed)
    out = _by_server_and_time(agg, ordered).select(
        "server_id",
        "window_start",
        "window_end",
        to_cents(F.col("net_in_max")).alias(rule.first),
        to_cents(F.col("disk_io_max")).alias(rule.second),
    )
    return out.withColumn("alert", classify(rule))


def float_peak_frame(
    keyed: DataFrame, rule: AlertRule = NET_DISK_RULE, window: SlidingWindow = DEFAULT_WINDOW, cutoff: str = NET_DISK_CUTOFF
) -> DataFrame:
    """Windowed peaks of double measures as ten-digit decimals; a peak that does not fit is null and breaches nothing."""
    agg = W.trim_before_clock(W.sliding_aggregate(keyed, maxes=["net_in", "disk_io"], window=window), cutoff)
    out = agg.select(
        "server_id",
        "window_start",
        "window_end",
        F.col("net_in_max").try_cast("decimal(10,2)").alias(rule.first),
        F.col("disk_io_max").try_cast("decimal(10,2)").alias(rule.second),
    )
    return out.withColumn("alert", classify(rule))


def cpu_mem_frame(cpu_raw: DataFrame, mem_raw: DataFrame, rule: AlertRule = CPU_MEM_RULE) -> DataFrame:
    """The CPU/memory report frame from raw cpu and mem family tables."""
    return mean_frame(cpu_mem_pairs(cpu_raw, mem_raw), rule)


def net_disk_frame(
    net_raw: DataFrame, disk_raw: DataFrame, rule: AlertRule = NET_DISK_RULE, cutoff: str | None = NET_DISK_CUTOFF, ordered: bool = False
) -> DataFrame:
    """The network/disk report frame from raw net and disk family tables."""
    return peak_frame(net_disk_pairs(net_raw, disk_raw), rule, cutoff=cutoff, ordered=ordered)
