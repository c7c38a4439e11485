"""Jobs over data with full timestamps, against plain-Python rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hostpulse.functions.parsing import parse_timestamp
from hostpulse.plans import dated
from hostpulse.sources import tables
from hostpulse.streaming import jobs

import brute
from conftest import data_dir

EPOCH = dt.datetime(1970, 1, 1)


def test_full_time_text(spark):
    # Made-up time texts, most of them deliberately wrong.
    texts = {
        " 2026-05-14 21:00:00 ": dt.datetime(2026, 5, 14, 21),
        "2024-02-29T23:59:59.25": dt.datetime(2024, 2, 29, 23, 59, 59, 250000),
        "2026-02-30 21:00:00": None,
        "2026-05-15 24:00:00": None,
        "2026-05-15  20:00:00": None,
        "2026-05-15 20:00:00Z": None,
        "2026-05-15": None,
        "20:00:00": None,
        "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_timestamp("text")).collect()
    assert {r[0]: r[1] for r in rows} == texts


def _micros(text):
    try:
        return (dt.datetime.fromisoformat(text.strip(brute.WS)) - EPOCH) // dt.timedelta(microseconds=1)
    except (AttributeError, ValueError):
        return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retry_free_report_counts_each_sample_once(spark, scale):
    samples = set()
    for topic, _, _, _, value in brute.read_log(data_dir(scale), "retry_log"):
        status, ts, server, values = brute.decode(topic, value)
        if status == "ok" and topic in ("topic-cpu", "topic-mem") and len(ts or "") > 10 and _micros(ts) is not None and server is not None:
            samples.add((topic, _micros(ts), server, *values.items()))
    rows = [dict([("topic", s[0]), ("event_us", s[1]), ("server_id", s[2]), ("late", False), s[3]]) for s in samples]
    keys = [{(r["server_id"], r["event_us"]) for r in rows if r["topic"] == t} for t in ("topic-cpu", "topic-mem")]
    first = min((us for _, us in keys[0] & keys[1]), default=0)
    expect = [
        (server, (EPOCH + dt.timedelta(microseconds=us)).date(), brute.clock_text(us), brute.clock_text(us + 30_000_000), *values)
        for (server, us), values in brute.cpu_mem_windows(rows).items()
        if us >= first
    ]
    got = [tuple(r) for r in dated.retry_free_alert_report(spark, data_dir(scale)).collect()]
    assert got == sorted(expect, key=lambda r: (r[0].encode(), *r[1:3]))


def test_history_keeps_samples_of_every_export_once(spark, small_dir, tmp_path):
    export = tables.read_table(spark, small_dir, "dated_metrics")
    late = export.where("ts like '2026-05-16%'")

    def stored():
        return sorted(map(tuple, dated.read_sample_history(spark, str(tmp_path)).collect()))

    dated.update_sample_history(spark, export, str(tmp_path))
    once = stored()
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert once and sum(r[-1] for r in once) + bad.count() == export.count()
    assert set(os.listdir(tmp_path / "history")) >= {f"day={r[0]}" for r in once}
    dated.update_sample_history(spark, export, str(tmp_path))
    assert stored() == once
    dated.update_sample_history(spark, late, str(tmp_path))
    assert stored() == once


def _bursts(log, gap=600_000_000):
    """Bursts of copies by a pass in order of arrival."""
    open_, done = {}, []
    for topic, _, _, at, value in sorted(log, key=lambda r: (r[3], r[0], r[1], r[2])):
        if value is None:
            continue
        key = (topic, bytes(value))
        burst = open_.get(key)
        if burst is None or at - burst["last"] > gap:
            open_[key] = burst = {"key": key, "first": at, "n": 0, "passed": 0, "pass": None}
            done.append(burst)
        burst["last"], burst["n"] = at, burst["n"] + 1
        if burst["pass"] is None or at - burst["pass"] > gap:
            burst["pass"], burst["passed"] = at, burst["passed"] + 1
    return sorted((*b["key"], b["first"], b["last"], b["n"], b["passed"]) for b in done if b["n"] > 1)


def _found(bursts):
    columns = ["topic", "msg_value", F.unix_micros("first_arrival"), F.unix_micros("last_arrival"), "deliveries", "forwarded"]
    return sorted((r[0], bytes(r[1]), *r[2:]) for r in bursts.select(*columns).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retry_bursts(spark, scale):
    assert _found(jobs.stream_retry_bursts(spark, data_dir(scale))) == _bursts(brute.read_log(data_dir(scale), "retry_log"))


def test_retry_bursts_across_batches(spark, small_dir, tmp_path):
    log = tables.read_table(spark, small_dir, "retry_log").where(F.col("msg_value").isNotNull())
    cuts = log.selectExpr("percentile_approx(unix_micros(arrived_at), array(0.3, 0.5, 0.7))").first()[0]
    job = jobs.RetryBursts(str(tmp_path), 600_000_000)
    for batch_id, (low, high) in enumerate(zip([0, *cuts], [*cuts, 1 << 62])):
        job.process(log.where(F.unix_micros("arrived_at").between(low, high - 1)), batch_id)
    assert _found(job.result(spark)) == _bursts(brute.read_log(small_dir, "retry_log"))


def test_network_label_changes_follow_the_windows(spark, small_dir):
    rows = brute.flag_late(brute.consumed(small_dir, {"topic-net", "topic-disk"}))
    windows = brute.net_disk_windows(rows)
    expect = set()
    for (server, us), (_, _, label) in windows.items():
        before = windows.get((server, us - 10_000_000))
        if before is not None and before[2] != label:
            expect.add((server, EPOCH + dt.timedelta(microseconds=us), before[2], label))
    assert {tuple(r) for r in jobs.stream_net_disk_transitions(spark, small_dir).collect()} == expect


def test_recurring_alerts_count_days(spark, medium_dir):
    from collections import defaultdict

    reported, alerting = defaultdict(set), defaultdict(set)
    for r in dated.multi_day_frame(spark, medium_dir).collect():
        slot = (r.server_id, r.window_start.strftime("%H:") + f"{r.window_start.minute // 10}0:00")
        reported[slot].add(r.window_start.date())
        for alert in {r.cpu_mem_alert, r.net_disk_alert} - {""}:
            alerting[(*slot, alert)].add(r.window_start.date())
    expect = {k: (len(d), len(reported[k[:2]])) for k, d in alerting.items() if len(d) > 1}
    found = dated.recurring_alerts(spark, medium_dir).collect()
    assert expect and len(found) == len(expect)
    assert {(r.server_id, r.slot_start, r.alert): (r.days_alerting, r.days_reported) for r in found} == expect
    assert all(r.alert_share == r.days_alerting / r.days_reported for r in found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quiet_periods_are_what_alerts_leave(spark, scale):
    # Every window starts at a multiple of ten seconds, so a server's time is checked in steps of ten.
    windows = {}
    for r in dated.multi_day_frame(spark, data_dir(scale)).collect():
        at = (r.window_start - EPOCH) // dt.timedelta(seconds=10)
        windows.setdefault(r.server_id, {})[at] = (r.cpu_mem_alert, r.net_disk_alert) != ("", "")
    expect = []
    for server, alerts in windows.items():
        seen = {a + i for a in alerts for i in range(3)}
        loud = {a + i for a, alert in alerts.items() if alert for i in range(3)}
        stretches, begin = [], None
        for at in range(min(seen), max(seen) + 2):
            quiet = at <= max(seen) and at not in loud
            if quiet and begin is None:
                begin = at
            elif not quiet and begin is not None:
                stretches.append((begin, at, 10 * len(seen.intersection(range(begin, at)))))
                begin = None
        for rank, (a, b, observed) in enumerate(sorted(stretches, key=lambda s: (s[0] - s[1], s[0])), 1):
            expect.append((server, *[EPOCH + dt.timedelta(seconds=10 * t) for t in (a, b)], 10 * (b - a), observed, rank))
    assert expect and sorted(tuple(r) for r in dated.host_quiet_periods(spark, data_dir(scale)).collect()) == sorted(expect)
