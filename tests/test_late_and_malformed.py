"""Cases that go wrong only on larger logs or unusual input: partition-independent order, late first samples, malformed payloads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from hostpulse.functions.messages import decode_messages
from hostpulse.operators.ordering import number_rows
from hostpulse.plans import alert_analytics, reports
from hostpulse.streaming import jobs


def write_log(spark, folder, rows):
    """A message log of made-up payloads: (topic, arrival time, payload)."""
    schema = "topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp, msg_key binary, msg_value binary"
    at = lambda t: dt.datetime.fromisoformat(f"2026-05-14T{t}+00:00")
    log = [(topic, 0, i, at(arrived), None, bytearray(value)) for i, (topic, arrived, value) in enumerate(rows)]
    spark.createDataFrame(log, schema).coalesce(1).write.parquet(f"{folder}/topic_log.parquet")
    return str(folder)


@pytest.mark.parametrize("partitions", ["8", "64"])
def test_late_drops_do_not_depend_on_partitioning(spark, partitions):
    folder = data_dir("sf0.1")
    rows = brute.flag_late(brute.consumed(folder, set(brute.REQUIRED)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.topic: (r.consumed, r.dropped) for r in jobs.stream_late_drop_counts(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expect = {t: (sum(r["topic"] == t for r in rows), sum(r["topic"] == t and r["late"] for r in rows)) for t in brute.REQUIRED}
    assert found == expect


def test_number_rows_is_consecutive_over_wide_rows(spark):
    wide = spark.range(600_000).select(F.xxhash64("id").alias("x"), F.repeat(F.col("id").cast("string"), 40).alias("w"))
    numbered = number_rows(wide, ["x"])
    assert tuple(numbered.agg(F.count("*"), F.countDistinct("row_no"), F.min("row_no"), F.max("row_no")).first()) == (600_000, 600_000, 1, 600_000)


def whole_report(spark, folder, work):
    frame = alert_analytics.topic_cpu_mem_frame(alert_analytics.decoded_cpu_mem_table(spark, folder, str(work)))
    return sorted(map(tuple, reports.sorted_report(frame, reports.CPU_MEM_RULE).collect()))


def test_upsert_reopens_windows_of_all_servers(spark, tmp_path):
    sample = lambda server, time, name: f'{{"ts": "{time}", "server_id": "{server}", "{name}": 50.0}}'.encode()
    rows = [
        (topic, arrived, sample(server, time, name))
        for server, time, arrived in (("b", "19:00:05", "19:00:06"), ("b", "19:00:15", "19:00:16"), ("a", "18:59:40", "20:30:00"))
        for topic, name in (("topic-cpu", "cpu_pct"), ("topic-mem", "mem_pct"))
    ]
    folder = write_log(spark, tmp_path, rows)
    found = sorted(map(tuple, alert_analytics.upsert_alert_report(spark, folder).collect()))
    assert found == whole_report(spark, folder, tmp_path / "work")
    assert {(r[0], r[1]) for r in found} >= {("b", "18:59:40"), ("b", "18:59:50"), ("b", "19:00:00")}


def test_upsert_equals_the_whole_report(spark, medium_dir, tmp_path):
    found = sorted(map(tuple, alert_analytics.upsert_alert_report(spark, medium_dir).collect()))
    assert found and found == whole_report(spark, medium_dir, tmp_path)


@pytest.mark.parametrize(
    "payload",
    [
        b'{"ts": "18:00:00", "server_id": "a\xff", "cpu_pct": 1.0}',
        b"{'ts': '18:00:00', 'server_id': 'a', 'cpu_pct': 1.0}",
        b'{"ts": "18:00:00", "server_id": "a", "cpu_pct": 1.0} more',
        b'{"ts": "18:00:00", "server_id": "a", "cpu_pct": 1.0}, {}',
        b'{"ts": "18:00:00", "server_id": "a", "cpu_pct": 1.0}] more',
        b'{"ts": "18:00:00", "server_id": "a", "cpu_pct": 1.0}, {}] more',
        b'{"ts": 18.5, "server_id": "18.5", "cpu_pct": 1.0}',
        b'{"ts": {"a": ":"}, "server_id": "{b}", "cpu_pct": 1.0}',
        b'{"ts": "18:00:00", "server_id": 123, "cpu_pct": NaN}',
        b' {"ts": "18:00:00", "server_id": "a", "cpu_pct": "1.5", "x": {"y": [1]}}\n',
        b"null",
        b"",
    ],
)
def test_decoding_is_as_strict_as_python_json(spark, payload):
    # Payloads deliberately corrupted for this test.
    row = decode_messages(spark.createDataFrame([("topic-cpu", bytearray(payload))], "topic string, msg_value binary")).first()
    status, ts, server_id, measures = brute.decode("topic-cpu", payload)
    assert (row.status, row.ts, row.server_id, row.cpu_pct) == (status, ts, server_id, measures.get("cpu_pct"))


def test_a_huge_value_is_not_skipped(spark, tmp_path):
    landed = lambda name, columns, rows: spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    landed("net_landed", "ts string, server_id string, net_in string, net_out string", [("21:00:00", "a", "1e25", "1"), ("21:00:01", "a", "5", "1")])
    landed("disk_landed", "ts string, server_id string, disk_io string", [("21:00:00", "a", "1"), ("21:00:01", "a", "1")])
    rows = reports.net_disk_report(spark, str(tmp_path)).collect()
    huge = [r for r in rows if r.window_start == "21:00:00"]
    assert huge[0].max_net_in > 10**15 and huge[0].alert != ""


@pytest.mark.parametrize("name", ["cpu_mem_alert_report", "net_disk_alert_report", "host_metrics_cpu_mem_alerts", "host_metrics_net_disk_alerts"])
def test_reports_come_back_in_order(spark, medium_dir, name):
    rows = [(r.server_id, r.window_start) for r in getattr(reports, name)(spark, medium_dir).collect()]
    assert rows and rows == sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))


def test_flapping_adds_up_to_the_transitions(spark, medium_dir):
    changes = alert_analytics.host_flapping_report(spark, medium_dir).agg(F.sum("changes"), F.sum("windows")).first()
    transitions = alert_analytics.label_transitions(spark, medium_dir).agg(F.sum("transitions")).first()[0]
    assert tuple(changes) == (transitions, alert_analytics.cpu_mem_frame(spark, medium_dir).count())


def test_report_differences_match_a_comparison_in_python(spark, medium_dir):
    def windows(frame, rule):
        return {(r.server_id, r.window_start): (r[rule.first], r[rule.second], r.alert) for r in frame.collect()}

    expect = {}
    for name, rule, landed, direct in (
        ("cpu_mem", reports.CPU_MEM_RULE, reports.cpu_mem_frame, reports.host_metrics_cpu_mem_frame),
        ("net_disk", reports.NET_DISK_RULE, reports.net_disk_frame, reports.host_metrics_net_disk_frame),
    ):
        a, b = windows(landed(spark, medium_dir), rule), windows(direct(spark, medium_dir, "sent_metrics"), rule)
        expect |= {(name, *k): (a.get(k), b.get(k)) for k in a.keys() | b.keys() if a.get(k) != b.get(k)}
    found = {}
    for r in alert_analytics.landed_vs_direct_report_diff(spark, medium_dir).collect():
        sides = [(r[f"{s}_first"], r[f"{s}_second"], r[f"{s}_alert"]) if r.found_in in (s, "both") else None for s in ("landed", "direct")]
        found[r.report, r.server_id, r.window_start] = tuple(sides)
    assert found == expect and found


def test_network_report_lines_and_episodes(spark, medium_dir):
    rows = [tuple(r) for r in reports.net_disk_report(spark, medium_dir).collect()]
    lines = [r.line for r in sorted(reports.net_disk_report_csv_lines(spark, medium_dir).collect(), key=lambda r: r.line_no)]
    assert lines[0] == "server_id,window_start,window_end,max_net_in,max_disk_io,alert"
    text = lambda v: "" if v is None else str(v)
    assert lines[1:] == [",".join([*map(text, r[:5]), r[5] or '""']) for r in rows]

    seconds = lambda t: sum(int(x) * f for x, f in zip(t.split(":"), (3600, 60, 1)))
    episodes, last = 0, None
    for server, start, _, _, _, alert in rows:
        now = (server, alert, seconds(start))
        episodes += bool(alert) and last != (server, alert, seconds(start) - 10)
        last = now
    assert alert_analytics.net_disk_alert_episodes(spark, medium_dir).count() == episodes
