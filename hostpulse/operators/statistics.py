"""Exact order statistics per key without gathering a key's values in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, key: str, value: str, bucket_width: float = 1.0, name: str = "median") -> DataFrame:
    """Per ``key``: the median of non-null ``value`` (mean of the two middle values when their number is even).

    Pass 1 counts values per key and coarse bucket (``floor(value /
    bucket_width)``) with partial aggregation, then a running count over the
    buckets of each key finds the bucket(s) holding the middle ranks; a key
    has one row per occupied bucket, which the value range bounds. Pass 2
    counts the distinct exact values of those buckets only and locates the
    middle ranks inside them. No task ever holds more than one key's occupied
    buckets or one bucket's distinct values. Keys without a value get no row.
    """
    vals = df.select(F.col(key).alias("_k"), F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)).cast("bigint"))
    per_bucket = vals.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_k")
    buckets = per_bucket.select(
        "_k", "_b", "_c", F.sum("_c").over(running).alias("_upto"), F.sum("_c").over(whole).alias("_n")
    )
    lo = F.floor((F.col("_n") + 1) / 2).cast("bigint")
    hi = (F.floor(F.col("_n") / 2) + 1).cast("bigint")
    before = F.col("_upto") - F.col("_c")

    def holds(rank: Column) -> Column:
        return (before < rank) & (F.col("_upto") >= rank)

    targets = buckets.where(holds(lo) | holds(hi)).select("_k", "_b", before.alias("_before"), lo.alias("_lo"), hi.alias("_hi"))
    exact = vals.join(targets.select("_k", "_b"), ["_k", "_b"], "left_semi").groupBy("_k", "_b", "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    inner = Window.partitionBy("_k", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = exact.join(targets, ["_k", "_b"]).withColumn("_end", F.col("_before") + F.sum("_c").over(inner))
    start = F.col("_end") - F.col("_c")

    def covers(rank: str) -> Column:
        return (start < F.col(rank)) & (F.col("_end") >= F.col(rank))

    lo_val = F.max(F.when(covers("_lo"), F.col("_v")))
    hi_val = F.max(F.when(covers("_hi"), F.col("_v")))
    picked = ranked.groupBy("_k").agg(lo_val.alias("_lo_v"), hi_val.alias("_hi_v"))
    median: Column = (F.col("_lo_v") + F.col("_hi_v")) / 2
    return picked.select(F.col("_k").alias(key), median.cast("double").alias(name))
