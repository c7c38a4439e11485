"""Balanced shards by range partitioning on sampled splitters, in DataFrame functions only."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostpulse.llm.common import documents

# Bytes that a record takes besides its text.
RECORD_BYTES = 16
# Ranges per shard, and sampled keys per range.
RANGES = 8
SAMPLES = 16
# Groups of equal texts up to this part of a shard stay together.
WHOLE_GROUP = 0.01


def _splitters(rows: DataFrame, ranges: int, total: int) -> list:
    """Keys that cut ``rows`` into ``ranges`` ranges of about equal size.

    A row is drawn with a chance in proportion to its size, decided by a hash of
    its key, so that reruns draw the same rows; about SAMPLES keys per range.
    """
    chance = F.col("size") * F.lit(SAMPLES * ranges / max(total, 1))
    draw = F.pmod(F.xxhash64("id", "text_hash", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = sorted(tuple(r) for r in rows.where(draw < chance).select("text_hash", "spread").collect())
    cuts = [drawn[i * len(drawn) // ranges] for i in range(1, ranges)] if drawn else []
    # A cut falls before a whole group of equal texts, unless the group holds several.
    return sorted({(h, s if i and cuts[i - 1][0] == h else -(1 << 63)) for i, (h, s) in enumerate(cuts)})


def _range_number(key: Column, splitters: list) -> Column:
    """How many of the sorted ``splitters`` are at or below ``key``, found by way of every k-th of them."""
    if not splitters:
        return F.lit(0)
    k = isqrt(len(splitters)) or 1
    as_array = lambda keys: F.expr("array(" + ",".join(f"struct({a},{b})" for a, b in keys) + ")").cast("array<struct<text_hash:bigint,spread:bigint>>")
    count = lambda array: F.size(F.filter(array, lambda s: s <= key))
    coarse = count(as_array(splitters[::k]))
    start = F.greatest(coarse - 1, F.lit(0)) * k
    return start + count(F.slice(as_array(splitters), start + 1, F.lit(k)))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row: ``shards`` shards of nearly equal bytes.

    Rows are ordered by a hash of their text and then of their id. Sampled
    splitters cut that order into many ranges, each small enough for one task,
    also where one text fills many of them. A range's place follows from the
    exact sizes of the ranges before it, and a row goes to the shard in which
    the middle of its place in the running total lies, so that a range too full for a shard is divided.
    Equal texts stay in one shard unless they take more than WHOLE_GROUP of it.
    ``slot`` numbers a shard's rows from 0.

    Null texts count as empty. Rows with equal ids and texts, or null ids, are
    placed like others. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.col(id_col)).alias("spread"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = _splitters(rows, RANGES * shards, total)
    rows = rows.withColumn("range", _range_number(F.struct("text_hash", "spread"), splitters))

    in_order = Window.partitionBy("range").orderBy("text_hash", "spread", "id")
    same_text = Window.partitionBy("range", "text_hash")
    rows = rows.withColumn("end", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("group_start", F.min(F.col("end") - F.col("size")).over(same_text)).withColumn("group_size", F.sum("size").over(same_text))
    # One row per range, and per range and shard: bounded by the number of splitters and shards.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("range").agg(F.sum("size").alias("bytes")).select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    place = F.when(F.col("group_size") <= WHOLE_GROUP * total / shards, F.col("group_start") + F.col("group_size") / 2)
    place = place.otherwise(F.col("end") - F.col("size") / 2) + F.col("offset")
    rows = rows.join(F.broadcast(ranges), "range")
    rows = rows.withColumn("shard", F.least(F.floor(place * shards / F.lit(float(max(total, 1)))), F.lit(shards - 1)).cast("int"))

    rows = rows.withColumn("row", F.row_number().over(Window.partitionBy("range", "shard").orderBy("text_hash", "spread", "id")) - 1)
    rows = rows.select("id", "size", "text_crc32", "range", "shard", "row").checkpoint()
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("range", "shard").agg(F.count("*").alias("n")).select("range", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot"))
    placed = rows.join(F.broadcast(parts), ["range", "shard"])
    return placed.select("id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = assign_shards(documents(spark, data_dir), 40)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
