"""Producer and consumer jobs, and audits of the message log.

The producer splits each wide sample into four JSON messages, one per family
topic. The consumers decode the messages of their topics and land each family
as a headed CSV folder. The audits count, deduplicate and reconcile messages.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostpulse.functions.clock import event_time_on_arrival_day, instant_seconds_between, utc_instant
from hostpulse.functions.messages import STATUS_OK, decode_messages, encode_payload
from hostpulse.functions.parsing import clock_micros, parse_clock, parse_double
from hostpulse.model import CPU, DISK, FAMILIES, MEASURES, MEM, NET
from hostpulse.session import new_work_dir
from hostpulse.sources import tables
from hostpulse.sources.csv_files import write_csv
from hostpulse.sources.files import save_counts
from hostpulse.sources.topics import ENVELOPE_SCHEMA, publish, subscribe
from hostpulse.streaming import landing

# Column order of message rows that carry every measure.
_MESSAGE_COLUMNS = ["ts", "server_id", *MEASURES]


def typed_wide(wide: DataFrame) -> DataFrame:
    """Wide rows with ts and server_id as exact text and measures as the nearest double."""
    return wide.select("ts", "server_id", *[parse_double(m).alias(m) for m in MEASURES])


def split_families(wide_typed: DataFrame) -> DataFrame:
    """Each wide row as four message rows: ``topic, msg_value`` and the payload's values.

    One ``inline`` over an array of four structs: a single scan and no shuffle.
    Measures a topic does not carry are null.
    """
    structs = []
    for fam in FAMILIES:
        fields = [F.lit(fam.topic).alias("topic"), encode_payload(fam).alias("msg_value"), F.col("ts"), F.col("server_id")]
        fields += [(F.col(m) if m in fam.measures else F.lit(None).cast("double")).alias(m) for m in MEASURES]
        structs.append(F.struct(*fields))
    return wide_typed.select(F.inline(F.array(*structs)))


def metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four messages of every wide host_metrics row, repeated rows included."""
    return split_families(typed_wide(tables.host_metrics(spark, data_dir)))


def publish_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer: publish four keyless JSON messages per wide row; returns the published messages.

    The messages go to a file transport below the shared work folder, one
    partition per topic, and the sent counts per topic and in total are
    observed during that single write. The returned rows are the same
    messages with their payload values, rebuilt from the export (one narrow
    scan) rather than by decoding the published JSON again.
    """
    work = new_work_dir(spark, "publish")
    sent = publish(metric_messages(spark, data_dir).select("topic", "msg_value"), os.path.join(work, "topics"), topics=[f.topic for f in FAMILIES])
    save_counts(spark, os.path.join(work, "sent_counts"), sent)
    return metric_messages(spark, data_dir).select("topic", "msg_value", *_MESSAGE_COLUMNS)


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the log, routed by topic and decoded, with a decoding status."""
    decoded = decode_messages(tables.topic_log(spark, data_dir))
    return decoded.select(
        "topic", "kafka_partition", "kafka_offset", "status", "ts", parse_clock("ts").alias("ts_time"), "server_id", *MEASURES
    )


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per topic, plus a total row (topic null)."""
    log = tables.topic_log(spark, data_dir).select("topic", F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("b"))
    per_topic = log.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), F.sum("b").cast("bigint").alias("payload_bytes"))
    # The total comes from the per-topic rows: a few rows, not a second scan.
    total = per_topic.agg(
        F.lit(None).cast("string").alias("topic"),
        F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).cast("bigint").alias("payload_bytes"),
    )
    return per_topic.unionByName(total)


def retried_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per topic and identical payload: the earliest arrival, then lowest partition and offset.

    The minimum of (arrival, partition, offset) picks the first copy inside a
    regular partial aggregation, so a payload repeated many times never
    gathers in one task.
    """
    log = tables.topic_log(spark, data_dir)
    first = F.min(F.struct("arrived_at", "kafka_partition", "kafka_offset"))
    return (
        log.groupBy("topic", "msg_value")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select("topic", "f.kafka_partition", "f.kafka_offset", "f.arrived_at", "copies")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, messages, offsets missing inside the range, first and last arrival."""
    log = tables.topic_log(spark, data_dir)
    return (
        log.groupBy("topic", "kafka_partition")
        .agg(
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select(
            "topic",
            "kafka_partition",
            "first_offset",
            "last_offset",
            "messages",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
            "first_arrival",
            "last_arrival",
        )
    )


def ingest_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per topic and UTC minute of arrival."""
    log = tables.topic_log(spark, data_dir)
    minute = F.timestamp_micros(F.floor(F.unix_micros("arrived_at") / 60_000_000).cast("bigint") * 60_000_000)
    return log.groupBy("topic", minute.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).cast("bigint").alias("payload_bytes")
    )


def _timed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable messages with a parsable ts: topic, event time on the arrival day and delay in seconds."""
    decoded = decode_messages(tables.topic_log(spark, data_dir)).where(F.col("status") == STATUS_OK)
    us = clock_micros("ts")
    timed = decoded.select("topic", "arrived_at", us.alias("_us")).where(F.col("_us").isNotNull())
    event = event_time_on_arrival_day(F.col("_us"), "arrived_at")
    return timed.select("topic", "arrived_at", event.alias("event_time")).withColumn(
        "delay", instant_seconds_between(F.col("arrived_at"), F.col("event_time"))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: decodable timed messages, those more than 30 s late, early ones and the worst delay."""
    decoded = decode_messages(tables.topic_log(spark, data_dir)).where(F.col("status") == STATUS_OK)
    us = clock_micros("ts")
    delay = instant_seconds_between(F.col("arrived_at"), event_time_on_arrival_day(us, F.col("arrived_at")))
    d = decoded.select("topic", F.when(us.isNotNull(), delay).alias("delay"))
    return d.groupBy("topic").agg(
        F.count("delay").alias("timed"),
        F.count_if(F.col("delay") > 30).alias("late"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.max("delay").alias("max_delay_seconds"),
    )


def approx_delivery_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery delay per topic.

    ``percentile_approx`` keeps a mergeable quantile sketch per topic (partial
    aggregation), so a hot topic is summarised per task before the shuffle.
    """
    t = _timed_messages(spark, data_dir)
    pct = F.percentile_approx("delay", [0.5, 0.95, 0.99], 10000)
    return t.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), pct.alias("p")).select(
        "topic", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")
    )


def family_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: distinct samples in the log, complete ones and those missing each family's message."""
    decoded = decode_messages(tables.topic_log(spark, data_dir)).where(F.col("status") == STATUS_OK)
    flags = [F.max(F.when(F.col("topic") == f.topic, 1).otherwise(0)).alias(f"has_{f.name}") for f in FAMILIES]
    samples = decoded.groupBy("ts", "server_id").agg(*flags)
    has_all = F.col("has_cpu") + F.col("has_mem") + F.col("has_net") + F.col("has_disk") == 4
    return samples.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(has_all).alias("complete"),
        *[F.count_if(F.col(f"has_{f.name}") == 0).alias(f"missing_{f.name}") for f in FAMILIES],
    )


def _landed_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of all families as (family, ts, server_id, measures), header lines skipped."""
    parts = []
    for fam in FAMILIES:
        raw = tables.landed(spark, data_dir, fam.name)
        header = F.lit(True)
        for c in fam.columns:
            header = header & (F.col(c) == F.lit(c))
        parts.append(
            raw.where(~F.coalesce(header, F.lit(False))).select(
                F.lit(fam.name).alias("family"),
                "ts",
                "server_id",
                *[(parse_double(m) if m in fam.measures else F.lit(None).cast("double")).alias(m) for m in MEASURES],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _message_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode_messages(tables.topic_log(spark, data_dir)).where(F.col("status") == STATUS_OK)
    fam = F.lit(None).cast("string")
    for f in reversed(FAMILIES):
        fam = F.when(F.col("topic") == f.topic, F.lit(f.name)).otherwise(fam)
    return decoded.where(fam.isNotNull()).select(fam.alias("family"), "ts", "server_id", *MEASURES)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: decoded messages vs landed rows, matched tuples, messages never landed and extra landings.

    Both sides are counted per tuple in one aggregation over their union
    (null-safe grouping), so no join on nullable columns is needed.
    """
    tagged = _message_tuples(spark, data_dir).withColumn("_m", F.lit(1)).withColumn("_l", F.lit(0)).unionByName(
        _landed_tuples(spark, data_dir).withColumn("_m", F.lit(0)).withColumn("_l", F.lit(1))
    )
    per_tuple = tagged.groupBy("family", "ts", "server_id", *MEASURES).agg(F.sum("_m").alias("m"), F.sum("_l").alias("l"))
    out = per_tuple.groupBy("family").agg(
        F.sum("m").cast("bigint").alias("messages"),
        F.sum("l").cast("bigint").alias("landed"),
        F.sum(F.least("m", "l")).cast("bigint").alias("matched"),
    )
    fams = spark.createDataFrame([(f.name,) for f in FAMILIES], "family string")
    out = fams.join(out, "family", "left").fillna(0, ["messages", "landed", "matched"])
    return out.select(
        "family",
        "messages",
        "landed",
        "matched",
        (F.col("messages") - F.col("matched")).alias("not_landed"),
        (F.col("landed") - F.col("matched")).alias("extra_landed"),
    )


def _times(rows: DataFrame, copies: str, at_once: int = 100_000) -> DataFrame:
    """``rows``, each as often as its column ``copies`` says; no array holds more than ``at_once`` entries."""
    blocks = rows.where(F.col(copies) > 0).withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col(copies) - 1) / at_once))))
    left = F.least(F.col(copies) - F.col("_block") * at_once, F.lit(at_once)).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), left))).drop("_block", "_copy")


def repair_landed(sent: DataFrame, landed: dict[str, DataFrame], folder: str) -> DataFrame:
    """Rewrite landed family files so that they hold every sample as often as it was sent; returns what changed.

    ``sent`` has one row per decoded message (``family, ts, server_id`` and the
    measures) and ``landed`` each family's rows as text. Below ``folder``, the
    repaired files go to ``<family>``, as headed CSV, and rows taken out to
    ``removed``, as text with a ``reason`` ('header' or 'extra') and their number.
    Rows that stay keep their text. The result has a row for every sample whose
    count changed. ``folder`` is to be new: the landed rows are read while it is written.
    """
    spark = sent.sparkSession
    sample = ["family", "ts", "server_id", *MEASURES]
    parts = []
    for fam in FAMILIES:
        rows = landed[fam.name]
        header = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(c)) for c in fam.columns])
        values = [(parse_double(m) if m in fam.measures else F.lit(None).cast("double")).alias(m) for m in MEASURES]
        texts = F.struct(*[(F.col(m) if m in fam.measures else F.lit(None).cast("string")).alias(m) for m in MEASURES])
        parts.append(rows.select(F.lit(fam.name).alias("family"), "ts", "server_id", *values, texts.alias("texts"), header.alias("header"), F.lit(False).alias("sent")))
    texts = F.struct(*[F.col(m).cast("string").alias(m) for m in MEASURES])
    parts.append(sent.select(*sample, texts.alias("texts"), F.lit(False).alias("header"), F.lit(True).alias("sent")))
    # Counted first, so a sample that was repeated without end is a few rows from here on.
    counts = reduce(DataFrame.unionByName, parts).groupBy(*sample, "texts", "header", "sent").agg(F.count("*").alias("n"))

    of_sample = Window.partitionBy(*sample, "header")
    total = lambda is_sent: F.coalesce(F.sum(F.when(F.col("sent") == is_sent, F.col("n"))).over(of_sample), F.lit(0))
    in_order = of_sample.orderBy("sent", "texts")
    plan = counts.select("*", total(True).alias("messages"), total(False).alias("landed"), F.row_number().over(in_order).alias("nth"),
                         F.coalesce(F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # Landed rows stay until there are as many as messages; messages fill up what is missing.
    room = F.greatest(F.col("messages") - F.least("before", "landed"), F.lit(0))
    stay = F.when(F.col("header"), 0).when(F.col("sent"), room).otherwise(F.least("n", room))
    plan.withColumn("stay", stay).write.parquet(os.path.join(folder, "plan"))
    plan = spark.read.parquet(os.path.join(folder, "plan"))

    for fam in FAMILIES:
        rows = _times(plan.where(F.col("family") == fam.name).select("ts", "server_id", *[f"texts.{m}" for m in fam.measures], "stay"), "stay")
        write_csv(rows.select(*fam.columns), os.path.join(folder, fam.name))
    removed = plan.where("NOT sent AND stay < n")
    reason = F.when(F.col("header"), "header").otherwise("extra").alias("reason")
    removed.select("family", "ts", "server_id", "texts.*", reason, (F.col("n") - F.col("stay")).alias("rows")).write.parquet(os.path.join(folder, "removed"))
    changed = plan.where("NOT header AND nth = 1 AND messages <> landed")
    return changed.select(*sample, "messages", "landed", (F.col("messages") - F.col("landed")).alias("change"))


def repair_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the landed family files back in line with the message log: add samples never landed, remove extra rows."""
    landed = {fam.name: tables.landed(spark, data_dir, fam.name) for fam in FAMILIES}
    return repair_landed(_message_tuples(spark, data_dir), landed, new_work_dir(spark, "repair_landed_files"))


def _land(spark: SparkSession, data_dir: str, job: str, families) -> str:
    work = new_work_dir(spark, job)
    out = os.path.join(work, "landed")
    stream = subscribe(spark, tables.table_path(data_dir, "topic_log"), [f.topic for f in families])
    landing.run_landing(stream, out, os.path.join(work, "checkpoint"), families)
    return out


def land_cpu_mem_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer 1: land topic-cpu and topic-mem as cpu and mem files; returns the landed messages."""
    out = _land(spark, data_dir, "land_cpu_mem", (CPU, MEM))
    return landing.read_ledger(spark, out).select(
        "topic", "kafka_partition", "kafka_offset", "ts", "server_id", "cpu_pct", "mem_pct"
    )


def land_net_disk_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer 2: land topic-net and topic-disk as net and disk files; returns the landed messages."""
    out = _land(spark, data_dir, "land_net_disk", (NET, DISK))
    return landing.read_ledger(spark, out).select(
        "topic", "kafka_partition", "kafka_offset", "ts", "server_id", "net_in", "net_out", "disk_io"
    )


def resume_landing_after_stop(spark: SparkSession, data_dir: str, stop_at: str = "2026-05-14 20:00:00") -> DataFrame:
    """Land all four topics in two runs sharing one checkpoint, the log growing in between.

    Run 1 sees the messages that arrived before ``stop_at`` (UTC); then the
    rest of the log arrives as a new file and run 2 resumes from the saved
    position. The result is everything both runs landed.
    """
    work = new_work_dir(spark, "resume_landing")
    inbox, out, ckpt = (os.path.join(work, p) for p in ("inbox", "landed", "checkpoint"))
    log = tables.topic_log(spark, data_dir)
    cut = utc_instant(stop_at)
    log.where(F.col("arrived_at") < cut).write.mode("append").parquet(os.path.join(inbox, "before"))
    topics = [f.topic for f in FAMILIES]
    landing.run_landing(subscribe(spark, os.path.join(inbox, "*"), topics), out, ckpt)
    log.where(~(F.col("arrived_at") < cut)).write.mode("append").parquet(os.path.join(inbox, "after"))
    landing.run_landing(subscribe(spark, os.path.join(inbox, "*"), topics), out, ckpt)
    return landing.read_ledger(spark, out).select("topic", "kafka_partition", "kafka_offset", "ts", "server_id", *MEASURES)


def ingest(spark: SparkSession, wide: DataFrame, job: str) -> str:
    """Producer and both consumers: the rows of a wide export through the four topics into landed family files.

    Returns the folder of the landed files; the counts sent and received per topic are written beside them.
    """
    work = new_work_dir(spark, job)
    topics_dir, out = os.path.join(work, "topics"), os.path.join(work, "landed")
    sent = publish(split_families(typed_wide(wide)).select("topic", "msg_value"), topics_dir, topics=[f.topic for f in FAMILIES])
    save_counts(spark, os.path.join(work, "sent_counts"), sent)
    # The file transport carries no broker positions; the landing ledger
    # records the batch time as arrival and leaves positions empty.
    envelope = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(topics_dir)
    stream = envelope.select(
        "topic",
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        F.current_timestamp().alias("arrived_at"),
        "msg_key",
        "msg_value",
    )
    landing.run_landing(stream, out, os.path.join(work, "checkpoint"))
    return out


def ingest_host_metrics_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer and both consumers: wide rows through the four topics into the landed family files.

    Returns one row per landed family row, read back from the CSV folders.
    """
    out = ingest(spark, tables.host_metrics(spark, data_dir), "ingest")
    parts = []
    for fam in FAMILIES:
        rows = landing.read_landed_family(spark, out, fam.name)
        measures = [(parse_double(m) if m in fam.measures else F.lit(None).cast("double")).alias(m) for m in MEASURES]
        parts.append(rows.select(F.lit(fam.name).alias("family"), "ts", "server_id", *measures))
    return reduce(DataFrame.unionByName, parts)
