"""Ordered-sequence helpers that avoid one task per key.

``Window.partitionBy(key)`` sends all rows of a key to one task, so a host
holding a third of all samples would be sorted by a single task. Here each
key is split into time buckets: rows are ordered within ``(key, bucket)`` and
the first row of a bucket takes its predecessor from the last row of the
nearest earlier bucket, found in a summary with one row per key and bucket.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``on`` treating nulls as equal (``<=>``), keeping one copy of the key columns."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for c in on:
        term = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = term if cond is None else cond & term
    joined = l.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    keys = [F.col(f"_l.{c}").alias(c) for c in on]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in on]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in on]
    return joined.select(*keys, *rest_l, *rest_r)


def epoch_micros_ntz(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` (time zone independent)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carry: Sequence[str],
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the same key.

    ``order`` is a ``timestamp_ntz`` column giving a strict order within a key
    (for instance distinct instants). The first row of a key gets nulls.
    ``bucket_seconds`` bounds what one task orders: a host's rows of one
    bucket. The stitching summary has one row per key and bucket, and is
    ordered per key, so it stays small for any sample rate.
    """
    keys = list(keys)
    bucket = F.floor(epoch_micros_ntz(order) / (bucket_seconds * 1_000_000)).cast("bigint")
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    staged = b.withColumn("_rn", F.row_number().over(inner))
    for c in carry:
        staged = staged.withColumn(f"_lag_{c}", F.lag(c).over(inner))
    last = F.max_by(F.struct(*carry), F.col(order))
    per_bucket = staged.groupBy(*keys, "_bucket").agg(last.alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    boundary = per_bucket.select(*keys, "_bucket", F.lag("_last").over(across).alias("_before"))
    joined = staged.join(boundary, keys + ["_bucket"], "left")
    first = F.col("_rn") == 1
    for c in carry:
        joined = joined.withColumn(f"prev_{c}", F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")))
    return joined.drop("_bucket", "_rn", "_before", *[f"_lag_{c}" for c in carry])


def spaced_first_rows(
    rows: DataFrame,
    group: Sequence[str],
    time_col: str,
    node: Sequence[str],
    gap: int,
    after_col: str,
    work_dir: str,
) -> DataFrame:
    """Per group, the rows a greedy pass in time order keeps when a kept row blocks the next ``gap``.

    The pass keeps the first row whose time is more than ``gap`` after the
    previous kept row (``after_col`` holds the time of a row kept earlier, or
    null), ties broken by the ``node`` columns, which identify a row. It is
    sequential by definition, so it is computed without gathering a group:

    * every row's successor, the first row more than ``gap`` later, comes from
      an as-of step over the rows range-partitioned in time order, with the
      first row of later partitions carried in a table of one row per
      partition and group (both read the same checkpointed partitions);
    * the kept rows are the successor chain from the first kept row. The
      chain is followed by pointer doubling: each level doubles the jump
      length and the kept set, and is written below ``work_dir`` so its
      lineage stays short. The number of levels is the logarithm of the
      longest possible chain, the largest time span over ``gap``.

    Returns the ``node`` columns of the kept rows.
    """
    g = list(group)
    ids = F.struct(*[F.col(c) for c in node])
    key = F.struct(F.col(time_col), *[F.col(c) for c in node])
    data = rows.select(*g, F.col(time_col).alias("_at"), F.lit(0).alias("_kind"), key.alias("_node"), F.lit(None).alias("_src"))
    queries = rows.select(*g, (F.col(time_col) + gap).alias("_at"), F.lit(1).alias("_kind"), F.lit(None).alias("_node"), ids.alias("_src"))
    start_at = F.coalesce(F.max(after_col) + gap, F.lit(-(1 << 62)))
    starts = rows.groupBy(*g).agg(start_at.alias("_at")).select(
        *g, "_at", F.lit(1).alias("_kind"), F.lit(None).alias("_node"), F.lit(None).alias("_src")
    )
    schema_node = data.schema["_node"].dataType
    schema_src = queries.schema["_src"].dataType
    union = (
        data.withColumn("_src", F.col("_src").cast(schema_src))
        .unionByName(queries.withColumn("_node", F.col("_node").cast(schema_node)))
        .unionByName(starts.withColumn("_node", F.col("_node").cast(schema_node)).withColumn("_src", F.col("_src").cast(schema_src)))
    )
    ranged = union.repartitionByRange(*[F.col(c) for c in g], F.col("_at"), F.col("_kind")).withColumn("_pid", F.spark_partition_id()).checkpoint()
    later_rows = Window.partitionBy("_pid", *g).orderBy(F.col("_at").desc(), F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_next", F.min(F.when(F.col("_kind") == 0, F.col("_node"))).over(later_rows))
    pairs = ranged.groupBy("_pid", *g).agg(F.min(F.when(F.col("_kind") == 0, F.col("_node"))).alias("_pmin"))
    later_parts = Window.partitionBy(*g).orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = pairs.select("_pid", *g, F.min("_pmin").over(later_parts).alias("_carry"))
    asof = join_null_safe(local.where(F.col("_kind") == 1), carry, ["_pid", *g]).select(
        "_src", F.coalesce("_next", "_carry").alias("_succ")
    )
    node_of = [F.col(f"_succ.{c}").alias(c) for c in node]

    def save(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work_dir, name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    jump = save(asof.where(F.col("_src").isNotNull() & F.col("_succ").isNotNull()).select(
        F.col("_src").alias("x"), F.struct(*node_of).alias("y")
    ), "jump_0")
    kept = save(asof.where(F.col("_src").isNull() & F.col("_succ").isNotNull()).select(F.struct(*node_of).alias("x")), "kept_0")
    span = rows.groupBy(*g).agg(((F.max(time_col) - F.min(time_col)) / gap).alias("_s")).agg(F.max("_s")).first()[0]
    levels = 0 if span is None else int(math.ceil(math.log2(span + 2)))
    for k in range(levels):
        step = kept.join(jump, "x").select(F.col("y").alias("x"))
        kept = save(kept.unionByName(step).distinct(), f"kept_{k + 1}")
        if k + 1 < levels:
            a, b = jump.alias("a"), jump.alias("b")
            jump = save(a.join(b, F.col("a.y") == F.col("b.x")).select(F.col("a.x").alias("x"), F.col("b.y").alias("y")), f"jump_{k + 1}")
    return kept.select(*[F.col(f"x.{c}").alias(c) for c in node])
