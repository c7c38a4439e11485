"""Streaming jobs against plain-Python reference implementations on the smallest tables."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostpulse.model import CPU, CPU_MEM_RULE, MEM
from hostpulse.operators.alerts import report_rows
from hostpulse.sources.topics import subscribe
from hostpulse.streaming import jobs
from hostpulse.plans import messages

import brute
from conftest import data_dir


def test_late_drop_counts_match_sequential_rule(spark, small_dir):
    rows = brute.flag_late(brute.consumed(small_dir, set(brute.REQUIRED)))
    expect = defaultdict(lambda: [0, 0, None])
    for r in rows:
        e = expect[r["topic"]]
        e[0] += 1
        if r["late"]:
            e[1] += 1
            e[2] = max(e[2] or 0, r["lag_us"])
    got = {r.topic: (r.consumed, r.dropped, r.max_lag_seconds) for r in jobs.stream_late_drop_counts(spark, small_dir).collect()}
    assert got == {t: (c, d, None if lag is None else lag / 1e6) for t, (c, d, lag) in expect.items()}


def test_stream_cpu_mem_alerts_match_sequential_rule(spark, small_dir):
    rows = brute.flag_late(brute.consumed(small_dir, {"topic-cpu", "topic-mem"}))
    expect = {(s, brute.clock_text(w)): v for (s, w), v in brute.cpu_mem_windows(rows).items()}
    got = {(r.server_id, r.window_start): (r.avg_cpu, r.avg_mem, r.alert) for r in jobs.stream_cpu_mem_alerts(spark, small_dir).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_dedup_keeps_first_copy_per_ten_minutes(spark, scale):
    small_dir = data_dir(scale)
    log = sorted(brute.read_log(small_dir), key=lambda r: (r[3], r[0], r[1], r[2]))
    last = {}
    expect = set()
    for topic, part, off, arrived_us, value in log:
        key = (topic, None if value is None else bytes(value))
        if key not in last or arrived_us - last[key] > 600_000_000:
            last[key] = arrived_us
            expect.add((topic, part, off))
    got = {(r.topic, r.kafka_partition, r.kafka_offset) for r in jobs.stream_dedup_retries(spark, small_dir).collect()}
    assert got == expect


def test_landing_lands_each_decodable_message_once_across_a_restart(spark, small_dir):
    expect = Counter()
    for topic, part, off, _, value in brute.read_log(small_dir):
        if brute.decode(topic, value)[0] == "ok":
            expect[(topic, part, off)] += 1
    got = Counter((r.topic, r.kafka_partition, r.kafka_offset) for r in messages.resume_landing_after_stop(spark, small_dir).collect())
    assert got == expect


def test_topic_counts(spark, small_dir):
    expect = Counter(r[0] for r in brute.read_log(small_dir))
    got = {r.topic: r.messages for r in jobs.stream_topic_counts(spark, small_dir).collect()}
    assert got.pop(None) == sum(expect.values())
    assert got == dict(expect)


def _staged_log(spark, folder, tmp_path, parts=4):
    """The log split by arrival time into ``parts`` files, so a stream reads it in several batches."""
    from pyspark.sql import functions as F

    log = spark.read.parquet(f"{folder}/topic_log.parquet")
    bounds = log.selectExpr("percentile_approx(unix_micros(arrived_at), array(0.25, 0.5, 0.75))").first()[0]
    edges = [None] + list(bounds) + [None]
    us = F.unix_micros("arrived_at")
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (us >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (us < edges[i + 1])
        log.where(cond).coalesce(1).write.parquet(str(tmp_path / "inbox" / f"part{i}"))
    return str(tmp_path / "inbox" / "*")


def test_event_time_job_across_batches(spark, small_dir, tmp_path):
    from hostpulse.streaming.event_time import EventTimeJob, WindowedOutput

    source = _staged_log(spark, small_dir, tmp_path)
    job = EventTimeJob(str(tmp_path / "job"), jobs._decoded_rows((CPU, MEM)), 30, WindowedOutput(jobs._cpu_mem_windows, 30))
    job.run(subscribe(spark, source, [CPU.topic, MEM.topic], max_bytes_per_trigger=1))
    job.flush_open_windows(spark)
    rows = brute.flag_late(brute.consumed(small_dir, {"topic-cpu", "topic-mem"}))
    expect = {(s, brute.clock_text(w)): v for (s, w), v in brute.cpu_mem_windows(rows).items()}
    got = {(r.server_id, r.window_start): (r.avg_cpu, r.avg_mem, r.alert) for r in report_rows(job.windows_result(spark), CPU_MEM_RULE).collect()}
    assert got == expect
    closed = spark.read.parquet(str(tmp_path / "job" / "closed")).select("batch").distinct().count()
    assert closed >= 2
    # Only the rows that open windows may need are kept, for the last batch and the one before it.
    stored = spark.read.parquet(str(tmp_path / "job" / "needed"))
    assert stored.select("batch").distinct().count() == 2
    assert stored.agg(F.max("event_us") - F.min("event_us")).first()[0] <= 7200 * 1_000_000 and stored.count() < len(rows) / 10


def test_files_in_any_order_give_the_same_windows(spark, small_dir, tmp_path):
    from hostpulse.streaming.arrival_order import ArrivalBuffer, first_offsets
    from hostpulse.streaming.event_time import EventTimeJob, WindowedOutput

    source = _staged_log(spark, small_dir, tmp_path)
    # A stream takes its oldest files first.
    for at, part in enumerate((2, 0, 3, 1)):
        for file in (tmp_path / "inbox" / f"part{part}").iterdir():
            os.utime(file, (1_000_000 + at, 1_000_000 + at))
    topics = [CPU.topic, MEM.topic]
    starts = first_offsets(spark.read.parquet(source).where(F.col("topic").isin(topics)))

    def run():
        buffer = ArrivalBuffer(str(tmp_path / "job" / "arrival"), starts)
        job = EventTimeJob(str(tmp_path / "job"), jobs._decoded_rows((CPU, MEM)), 30, WindowedOutput(jobs._cpu_mem_windows, 30), buffer)
        job.run(subscribe(spark, source, topics, max_bytes_per_trigger=1))
        job.flush_open_windows(spark)
        return job

    job = run()
    rows = brute.flag_late(brute.consumed(small_dir, set(topics)))
    expect = {(s, brute.clock_text(w)): v for (s, w), v in brute.cpu_mem_windows(rows).items()}
    found = report_rows(job.windows_result(spark), CPU_MEM_RULE).collect()
    assert {(r.server_id, r.window_start): (r.avg_cpu, r.avg_mem, r.alert) for r in found} == expect and len(found) == len(expect)
    assert job.drop_counts(spark).agg(F.sum("dropped")).first()[0] == sum(r["late"] for r in rows)


def test_retry_filter_across_batches(spark, small_dir, tmp_path):
    from hostpulse.sources.topics import LOG_SCHEMA

    source = _staged_log(spark, small_dir, tmp_path)
    job = jobs.RetryFilter(str(tmp_path / "dedup"), 600_000_000)
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    stream.writeStream.foreachBatch(job.process).option("checkpointLocation", str(tmp_path / "dedup" / "ck")).trigger(
        availableNow=True
    ).start().awaitTermination()
    log = sorted(brute.read_log(small_dir), key=lambda r: (r[3], r[0], r[1], r[2]))
    last, expect = {}, set()
    for topic, part, off, arrived_us, value in log:
        key = (topic, None if value is None else bytes(value))
        if key not in last or arrived_us - last[key] > 600_000_000:
            last[key] = arrived_us
            expect.add((topic, part, off))
    got = {(r.topic, r.kafka_partition, r.kafka_offset) for r in job.result(spark).collect()}
    assert got == expect


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from hostpulse.plans import alert_analytics, messages as M, reports

    def snapshot():
        return {
            "report": sorted(tuple(r) for r in reports.cpu_mem_report(spark, small_dir).collect()),
            "rate": sorted(tuple(r) for r in M.ingest_rate_per_minute(spark, small_dir).collect()),
            "late": sorted(tuple(r) for r in M.late_arrival_report(spark, small_dir).collect()),
            "upsert": sorted(tuple(r) for r in alert_analytics.upsert_alert_report(spark, small_dir).collect()),
            "stream": sorted(tuple(r) for r in jobs.stream_cpu_mem_alerts(spark, small_dir).collect()),
        }

    base = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base


def test_stream_net_disk_alerts_match_sequential_rule(spark, small_dir):
    rows = brute.flag_late(brute.consumed(small_dir, {"topic-net", "topic-disk"}))
    expect = {(s, brute.clock_text(w)): v for (s, w), v in brute.net_disk_windows(rows).items()}
    got = {(r.server_id, r.window_start): (r.max_net_in, r.max_disk_io, r.alert) for r in jobs.stream_net_disk_alerts(spark, small_dir).collect()}
    assert got == expect


def test_stream_cpu_minute_averages_match_sequential_rule(spark, small_dir):
    rows = brute.flag_late(brute.consumed(small_dir, {"topic-cpu"}))
    expect = {(s, brute.clock_text(m)): v for (s, m), v in brute.cpu_minutes(rows).items()}
    got = {(r.server_id, r.minute_start): (r.readings, r.avg_cpu) for r in jobs.stream_cpu_minute_averages(spark, small_dir).collect()}
    assert got == expect


def test_stream_alert_transitions_follow_the_windows(spark, small_dir):
    rows = brute.flag_late(brute.consumed(small_dir, {"topic-cpu", "topic-mem"}))
    windows = brute.cpu_mem_windows(rows)
    expect = set()
    for (s, w), (_, _, label) in windows.items():
        prev = windows.get((s, w - 10_000_000))
        if prev is not None and prev[2] != label:
            expect.add((s, brute.clock_text(w), prev[2], label))
    got = {tuple(r) for r in jobs.stream_alert_transitions(spark, small_dir).collect()}
    assert got == expect


def test_event_time_job_resumes_after_a_stop(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from hostpulse.model import CPU, CPU_MEM_RULE, MEM
    from hostpulse.operators.alerts import report_rows
    from hostpulse.sources.topics import subscribe
    from hostpulse.streaming.event_time import EventTimeJob, WindowedOutput

    log = spark.read.parquet(f"{small_dir}/topic_log.parquet")
    middle = log.selectExpr("percentile_approx(unix_micros(arrived_at), 0.5)").first()[0]
    inbox = tmp_path / "inbox"
    log.where(F.unix_micros("arrived_at") < middle).write.parquet(str(inbox / "first"))

    def run():
        job = EventTimeJob(str(tmp_path / "job"), jobs._decoded_rows((CPU, MEM)), 30, WindowedOutput(jobs._cpu_mem_windows, 30))
        job.run(subscribe(spark, str(inbox / "*"), [CPU.topic, MEM.topic]))
        job.flush_open_windows(spark)
        return job

    run()
    log.where(F.unix_micros("arrived_at") >= middle).write.parquet(str(inbox / "second"))
    job = run()
    rows = brute.flag_late(brute.consumed(small_dir, {"topic-cpu", "topic-mem"}))
    expect = {(s, brute.clock_text(w)): v for (s, w), v in brute.cpu_mem_windows(rows).items()}
    got = [(r.server_id, r.window_start, r.avg_cpu, r.avg_mem, r.alert) for r in report_rows(job.windows_result(spark), CPU_MEM_RULE).collect()]
    assert len(got) == len({(g[0], g[1]) for g in got})
    assert {(g[0], g[1]): g[2:] for g in got} == expect
