"""Running totals and row numbers in a global order, computed without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: Sequence[str | Column], amount: str | Column, name: str) -> DataFrame:
    """Add the sum ``name`` of ``amount`` over all rows up to this one in ``order`` (a total order).

    A window without partitions would pull every row into one task. Instead the
    rows are range-partitioned on the order, summed up within each partition,
    and shifted by the total of all earlier partitions. The partitioned rows are
    checkpointed, so that rows and totals see the same partitions: range
    boundaries are sampled anew each time a plan repeats the partitioning. The
    offset table has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("_pid").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_pid").agg(F.sum(amount).alias("_n"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.withColumn("_local", F.sum(amount).over(so_far))
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "row_no") -> DataFrame:
    """Add a 1-based consecutive ``name`` following ``order`` (a total order)."""
    return running_total(df, order, F.lit(1), name)


def top_n(df: DataFrame, order: Sequence[str | Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``name`` (an ``int``).

    ``orderBy().limit(n)`` runs as a per-task top-k, so at most ``n`` rows per
    task move; the numbering then runs over those ``n`` rows only.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    top = df.orderBy(*cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))
