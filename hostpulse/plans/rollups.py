"""Rollups, activity profiles and approximate fleet statistics of the wide export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.clock import format_clock, ntz_seconds_between
from hostpulse.functions.numeric import half_up_mean
from hostpulse.functions.parsing import parse_clock
from hostpulse.operators.ordering import top_n
from hostpulse.operators.samples import typed_samples
from hostpulse.operators.sequences import with_previous
from hostpulse.operators.statistics import exact_median
from hostpulse.sources import tables

# Measure name and its output prefix in the rollups.
_ROLLUP_MEASURES = (("cpu_pct", "cpu"), ("mem_pct", "mem"), ("net_in", "net_in"), ("disk_io", "disk"))


def _kept(spark: SparkSession, data_dir: str, measures, precision: str = "decimal") -> DataFrame:
    return typed_samples(tables.host_metrics(spark, data_dir), list(measures), precision)


def _stats_aggs() -> list[Column]:
    aggs: list[Column] = [F.count(F.lit(1)).alias("samples")]
    for m, _ in _ROLLUP_MEASURES:
        aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max"), F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_cnt")]
    return aggs


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per server and minute: samples and min, exact mean and max of four measures."""
    kept = _kept(spark, data_dir, [m for m, _ in _ROLLUP_MEASURES])
    g = kept.groupBy("server_id", F.date_trunc("minute", "ts").alias("_minute")).agg(*_stats_aggs())
    cols: list[Column] = ["server_id", format_clock("_minute").alias("minute_start"), "samples"]
    for m, p in _ROLLUP_MEASURES:
        cols += [
            F.col(f"{m}_min").try_cast("decimal(18,6)").alias(f"{p}_min"),
            half_up_mean(F.col(f"{m}_sum"), F.col(f"{m}_cnt")).alias(f"{p}_avg"),
            F.col(f"{m}_max").try_cast("decimal(18,6)").alias(f"{p}_max"),
        ]
    return g.select(*cols)


def hourly_fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour over the fleet: active servers, samples, exact means and peaks of four measures.

    Rows are first combined per hour and server (partial aggregation per
    task), so the distinct-server count is a plain count of the second level
    and no host's samples gather in one task.
    """
    kept = _kept(spark, data_dir, [m for m, _ in _ROLLUP_MEASURES])
    per_server = kept.groupBy(F.date_trunc("hour", "ts").alias("_hour"), "server_id").agg(*_stats_aggs())
    aggs: list[Column] = [F.count(F.lit(1)).alias("servers"), F.sum("samples").cast("bigint").alias("samples")]
    for m, _ in _ROLLUP_MEASURES:
        aggs += [F.sum(f"{m}_sum").alias(f"{m}_sum"), F.sum(f"{m}_cnt").alias(f"{m}_cnt"), F.max(f"{m}_max").alias(f"{m}_max")]
    g = per_server.groupBy("_hour").agg(*aggs)
    cols: list[Column] = [format_clock("_hour").alias("hour_start"), "servers", "samples"]
    for m, p in _ROLLUP_MEASURES:
        cols += [
            half_up_mean(F.col(f"{m}_sum"), F.col(f"{m}_cnt")).alias(f"{p}_avg"),
            F.col(f"{m}_max").try_cast("decimal(18,6)").alias(f"{p}_max"),
        ]
    return g.select(*cols)


def _distinct_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept(spark, data_dir, [])
    return kept.groupBy("server_id", "ts").agg(F.count(F.lit(1)).alias("rows"))


def server_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: first and last sample, samples, distinct instants and median reporting interval.

    Intervals come from the bucketed predecessor step and their exact median
    from a two-pass histogram, so neither step holds a busy host's samples
    in one task.
    """
    inst = _distinct_instants(spark, data_dir)
    steps = with_previous(inst, ["server_id"], "ts", ["ts"])
    steps = steps.withColumn("_gap", ntz_seconds_between(F.col("ts"), F.col("prev_ts")))
    spans = steps.groupBy("server_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("rows").cast("bigint").alias("samples"),
        F.count(F.lit(1)).alias("distinct_times"),
    )
    median = exact_median(steps, "server_id", "_gap", name="median_interval_seconds")
    return spans.join(median, "server_id", "left")


def sample_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: float = 60.0) -> DataFrame:
    """Every stretch of more than ``min_gap_seconds`` without a sample, per server."""
    inst = _distinct_instants(spark, data_dir).select("server_id", "ts")
    steps = with_previous(inst, ["server_id"], "ts", ["ts"])
    gap = ntz_seconds_between(F.col("ts"), F.col("prev_ts"))
    return steps.where(gap > min_gap_seconds).select(
        "server_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_seconds")
    )


def hot_server_share(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` hosts with the most wide rows (null host as one group) and their share of all rows."""
    wide = tables.host_metrics(spark, data_dir).select("server_id")
    per = wide.groupBy("server_id").agg(F.count(F.lit(1)).alias("rows"))
    total = per.select(F.sum("rows")).scalar()
    ranked = top_n(per, [F.col("rows").desc(), F.col("server_id").asc_nulls_last()], n)
    return ranked.select("rank", "server_id", "rows", (F.col("rows") / total).alias("share"))


def network_in_out_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: total inbound and outbound traffic and their ratio."""
    kept = _kept(spark, data_dir, ["net_in", "net_out"], "double")
    g = kept.groupBy("server_id").agg(
        F.coalesce(F.sum("net_in"), F.lit(0.0)).alias("total_in"), F.coalesce(F.sum("net_out"), F.lit(0.0)).alias("total_out")
    )
    return g.select("server_id", "total_in", "total_out", F.when(F.col("total_out") != 0, F.col("total_in") / F.col("total_out")).alias("ratio"))


def approx_distinct_servers_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting servers per minute (HyperLogLog++), with exact sample counts."""
    t = tables.host_metrics(spark, data_dir)
    kept = t.select(parse_clock("ts").alias("ts"), "server_id").where(F.col("ts").isNotNull() & F.col("server_id").isNotNull())
    return kept.groupBy(F.date_trunc("minute", "ts").alias("_m")).agg(
        F.approx_count_distinct("server_id", 0.01).alias("servers_estimate"), F.count(F.lit(1)).alias("samples")
    ).select(format_clock("_m").alias("minute_start"), "servers_estimate", "samples")


def approx_cpu_percentiles_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of CPU per server from a mergeable sketch."""
    kept = _kept(spark, data_dir, ["cpu_pct"], "double").where(F.col("cpu_pct").isNotNull())
    pct = F.percentile_approx("cpu_pct", [0.5, 0.95, 0.99], 10000)
    return kept.groupBy("server_id").agg(F.count(F.lit(1)).alias("n"), pct.alias("p")).select(
        "server_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")
    )


def approx_heavy_hitter_servers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Hosts holding more than ``share`` of the wide rows, with row counts.

    Counting per host is a partial aggregation, so each task ships one count
    per host it saw; the threshold then applies to the exact counts.
    """
    wide = tables.host_metrics(spark, data_dir).select("server_id").where(F.col("server_id").isNotNull())
    per = wide.groupBy("server_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = per.select(F.sum("rows_estimate")).scalar()
    return per.where(F.col("rows_estimate") > total * share).select("server_id", "rows_estimate")
