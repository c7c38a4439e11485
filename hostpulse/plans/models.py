"""Models beyond fixed thresholds: joint anomaly scores and short-term CPU forecasts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.clock import format_clock
from hostpulse.functions.numeric import half_up_mean
from hostpulse.model import CPU_MEM_RULE
from hostpulse.operators import windows as W
from hostpulse.operators.samples import typed_samples
from hostpulse.session import new_work_dir
from hostpulse.sources import tables

# Features of a server window scored jointly.
FEATURES = ("avg_cpu", "avg_mem", "max_net_in", "max_disk_io")

# Squared Mahalanobis distance above which a window is called unusual: the
# 99.9% point of a chi-square distribution with four degrees of freedom.
CHI2_4_999 = 18.467


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and 30-second window (sliding by 10 s): mean CPU and memory, peak network-in and disk."""
    wide = tables.host_metrics(spark, data_dir)
    samples = typed_samples(wide, ["cpu_pct", "mem_pct", "net_in", "disk_io"])
    keyed = W.key_summary(samples, sums=["cpu_pct", "mem_pct"], maxes=["net_in", "disk_io"])
    agg = W.sliding_aggregate(keyed, sums=["cpu_pct", "mem_pct"], maxes=["net_in", "disk_io"], tasks=W.tasks_for(wide))
    return agg.select(
        "server_id",
        "window_start",
        "window_end",
        half_up_mean(F.col("cpu_pct_sum"), F.col("cpu_pct_cnt")).cast("double").alias("avg_cpu"),
        half_up_mean(F.col("mem_pct_sum"), F.col("mem_pct_cnt")).cast("double").alias("avg_mem"),
        F.col("net_in_max").cast("double").alias("max_net_in"),
        F.col("disk_io_max").cast("double").alias("max_disk_io"),
    )


def _moments(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fleet mean vector and covariance matrix of the features, from one aggregate row.

    The aggregate has a fixed size (four means and ten cross products), so
    bringing it to the driver does not grow with the data.
    """
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    rows = features.where(complete)
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")] + [F.avg(f).alias(f"m_{f}") for f in FEATURES]
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    r = rows.agg(*aggs).first()
    mean = np.array([r[f"m_{f}"] or 0.0 for f in FEATURES])
    cov = np.zeros((len(FEATURES), len(FEATURES)))
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            key = f"c_{a}_{b}" if i <= j else f"c_{b}_{a}"
            cov[i, j] = r[key] or 0.0
    return mean, cov


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every server window by the Mahalanobis distance of its four features from the fleet.

    The fleet mean and covariance come from one distributed aggregate; the
    4x4 inverse is applied as literal coefficients, so scoring is a plain
    projection. ``unusual`` marks windows beyond the 99.9% chi-square point.
    """
    # Both the fleet's moments and the scores read the windows, so they are computed once and stored.
    stored = os.path.join(new_work_dir(spark, "anomaly_scores"), "windows")
    windows = window_features(spark, data_dir)
    windows.write.parquet(stored)
    feats = spark.read.schema(windows.schema).parquet(stored)
    mean, cov = _moments(feats)
    inv = np.linalg.pinv(cov)
    centred = [F.col(f) - F.lit(float(mean[i])) for i, f in enumerate(FEATURES)]
    d2 = None
    for i in range(len(FEATURES)):
        for j in range(len(FEATURES)):
            term = centred[i] * centred[j] * F.lit(float(inv[i, j]))
            d2 = term if d2 is None else d2 + term
    # greatest() skips nulls, so a window missing a feature must stay null explicitly.
    d2 = F.when(d2.isNotNull(), F.greatest(d2, F.lit(0.0)))
    return feats.select(
        "server_id",
        format_clock("window_start").alias("window_start"),
        format_clock("window_end").alias("window_end"),
        *FEATURES,
        F.sqrt(d2).alias("score"),
        (d2 > F.lit(CHI2_4_999)).alias("unusual"),
    )


def minute_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and minute: the exact mean CPU of its samples, as a double, with the minute index."""
    samples = typed_samples(tables.host_metrics(spark, data_dir), ["cpu_pct"])
    g = samples.groupBy("server_id", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.sum("cpu_pct").alias("s"), F.count("cpu_pct").alias("c")
    )
    return g.where(F.col("c") > 0).select(
        "server_id",
        "minute",
        (F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("minute"))).alias("t"),
        half_up_mean(F.col("s"), F.col("c")).cast("double").alias("y"),
    )


def cpu_load_forecast(spark: SparkSession, data_dir: str, history_minutes: int = 30, horizon: int = 5) -> DataFrame:
    """Forecast each server's mean CPU for the next ``horizon`` minutes from its recent trend.

    A least-squares line is fitted per server to the minute means of the last
    ``history_minutes`` minutes before its latest minute (closed-form sums in
    one aggregation), then extended minute by minute. Predictions are clamped
    to 0-100 percent; ``above_threshold`` warns when a forecast exceeds the
    CPU alert threshold.
    """
    m = minute_cpu(spark, data_dir)
    last = m.groupBy("server_id").agg(F.max("t").alias("t_last"))
    recent = m.join(last, "server_id").where(F.col("t") > F.col("t_last") - history_minutes)
    x = (F.col("t") - F.col("t_last")).cast("double")
    fit = recent.groupBy("server_id", "t_last").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(F.col("y")).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    pred = F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h")))
    minute = F.timestamp_add("MINUTE", F.col("t_last") + F.col("h"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return ahead.select(
        "server_id",
        format_clock(minute).alias("forecast_minute"),
        F.col("h").alias("minutes_ahead"),
        F.col("n").alias("history_points"),
        F.round(pred, 2).alias("predicted_avg_cpu"),
        (F.round(pred, 2) > F.lit(float(CPU_MEM_RULE.first_threshold))).alias("above_threshold"),
    )
