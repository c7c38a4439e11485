"""Message decoding and log audits against plain-Python versions over whole test logs."""

from collections import Counter

import pytest

from hostpulse.plans import messages

import brute
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, scale):
    folder = data_dir(scale)
    expect = {}
    for topic, part, off, _, value in brute.read_log(folder):
        status, ts, sid, vals = brute.decode(topic, value)
        row = [status, ts, sid] + [vals.get(m) for m in ("cpu_pct", "mem_pct", "net_in", "net_out", "disk_io")]
        expect[(topic, part, off)] = tuple(row)
    got = {}
    for r in messages.decode_topic_messages(spark, folder).collect():
        got[(r.topic, r.kafka_partition, r.kafka_offset)] = (r.status, r.ts, r.server_id, r.cpu_pct, r.mem_pct, r.net_in, r.net_out, r.disk_io)
    assert got == expect


def test_retried_message_dedup_matches_python(spark, medium_dir):
    first = {}
    copies = Counter()
    for topic, part, off, arrived_us, value in brute.read_log(medium_dir):
        key = (topic, None if value is None else bytes(value))
        copies[key] += 1
        cand = (arrived_us, part, off)
        if key not in first or cand < first[key]:
            first[key] = cand
    expect = {(k[0], v[1], v[2], copies[k]) for k, v in first.items()}
    got = {(r.topic, r.kafka_partition, r.kafka_offset, r.copies) for r in messages.retried_message_dedup(spark, medium_dir).collect()}
    assert got == expect


def test_publish_splits_every_row_into_four_messages(spark, small_dir):
    import duckdb

    wide = duckdb.sql(f"SELECT ts, server_id, cpu_pct FROM read_parquet('{small_dir}/host_metrics.parquet')").fetchall()
    got = messages.publish_metric_messages(spark, small_dir).collect()
    assert Counter(r.topic for r in got) == {t: len(wide) for t in ("topic-cpu", "topic-mem", "topic-net", "topic-disk")}
    cpu = Counter((r.ts, r.server_id, r.cpu_pct) for r in got if r.topic == "topic-cpu")
    assert cpu == Counter((ts, sid, brute.measure(v) if v is None else _num(v)) for ts, sid, v in wide)


def _num(text):
    t = text.strip(brute.WS)
    if not brute.DECIMAL.fullmatch(t):
        return None
    f = float(t)
    return f if f == f and abs(f) != float("inf") else None


def _decoded(folder):
    out = []
    for topic, part, off, arrived_us, value in brute.read_log(folder):
        status, ts, sid, vals = brute.decode(topic, value)
        if status == "ok":
            out.append((topic, part, off, arrived_us, ts, sid, vals))
    return out


def test_family_completeness_matches_python(spark, medium_dir):
    seen = {}
    for topic, _, _, _, ts, sid, _ in _decoded(medium_dir):
        seen.setdefault((ts, sid), set()).add(topic)
    expect = {}
    for (ts, sid), topics in seen.items():
        e = expect.setdefault(sid, [0, 0, 0, 0, 0, 0])
        e[0] += 1
        e[1] += len(topics) == 4
        for i, t in enumerate(("topic-cpu", "topic-mem", "topic-net", "topic-disk")):
            e[2 + i] += t not in topics
    got = {r.server_id: [r.samples, r.complete, r.missing_cpu, r.missing_mem, r.missing_net, r.missing_disk]
           for r in messages.family_completeness(spark, medium_dir).collect()}
    assert got == expect


def test_late_arrival_report_matches_python(spark, medium_dir):
    expect = {}
    for topic, _, _, arrived_us, ts, _, _ in _decoded(medium_dir):
        e = expect.setdefault(topic, [0, 0, 0, None])
        us = brute.clock_us(ts)
        if us is None:
            continue
        delay = (arrived_us - (arrived_us // 86_400_000_000 * 86_400_000_000 + us)) / 1e6
        e[0] += 1
        e[1] += delay > 30
        e[2] += delay < 0
        e[3] = delay if e[3] is None else max(e[3], delay)
    got = {r.topic: [r.timed, r.late, r.early, r.max_delay_seconds] for r in messages.late_arrival_report(spark, medium_dir).collect()}
    assert got.keys() == expect.keys()
    for t in expect:
        assert got[t][:3] == expect[t][:3] and abs(got[t][3] - expect[t][3]) < 1e-6


def test_delivery_reconciliation_matches_python(spark, medium_dir):
    import duckdb

    measures = {"cpu": ["cpu_pct"], "mem": ["mem_pct"], "net": ["net_in", "net_out"], "disk": ["disk_io"]}
    sent = {f: Counter() for f in measures}
    for topic, _, _, _, ts, sid, vals in _decoded(medium_dir):
        fam = topic.split("-")[1]
        sent[fam][(ts, sid) + tuple(vals[m] for m in measures[fam])] += 1
    expect = {}
    for fam, cols in measures.items():
        landed = Counter()
        rows = duckdb.sql(f"SELECT ts, server_id, {', '.join(cols)} FROM read_parquet('{medium_dir}/{fam}_landed.parquet')").fetchall()
        for row in rows:
            if list(row) == ["ts", "server_id"] + cols:
                continue
            landed[(row[0], row[1]) + tuple(_num(v) if v is not None else None for v in row[2:])] += 1
        matched = sum(min(n, landed[k]) for k, n in sent[fam].items())
        m, l = sum(sent[fam].values()), sum(landed.values())
        expect[fam] = (m, l, matched, m - matched, l - matched)
    got = {r.family: (r.messages, r.landed, r.matched, r.not_landed, r.extra_landed) for r in messages.delivery_reconciliation(spark, medium_dir).collect()}
    assert got == expect


def test_approximate_queries_keep_their_bounds(spark, medium_dir):
    import math

    import duckdb

    from hostpulse.plans import rollups

    exact = dict(duckdb.sql(f"""
        SELECT strftime(date_trunc('minute', CAST('1970-01-01 ' || trim(ts) AS TIMESTAMP)), '%H:%M:%S'), count(DISTINCT server_id)
        FROM read_parquet('{medium_dir}/host_metrics.parquet')
        WHERE regexp_full_match(trim(ts), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{{1,6}})?') AND server_id IS NOT NULL
        GROUP BY 1""").fetchall())
    for r in rollups.approx_distinct_servers_per_minute(spark, medium_dir).collect():
        n = exact[r.minute_start]
        assert abs(r.servers_estimate - n) <= (1 if n < 20 else 0.05 * n)
    values = {}
    scan = {r.server_id: r for r in rollups.approx_cpu_percentiles_per_server(spark, medium_dir).collect()}
    from hostpulse.plans.quality import scan_host_metrics_typed

    for r in scan_host_metrics_typed(spark, medium_dir).where("ts is not null and server_id is not null and cpu_pct is not null").collect():
        values.setdefault(r.server_id, []).append(r.cpu_pct)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        row = scan[sid]
        assert row.n == n
        for q, p in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_late_data_report_corrections_match_python(spark, medium_dir):
    from hostpulse.plans import alert_analytics

    on_cpu, on_mem, all_cpu, all_mem = [], [], [], []
    for topic, _, _, arrived_us, ts, sid, vals in _decoded(medium_dir):
        if topic not in ("topic-cpu", "topic-mem"):
            continue
        us = brute.clock_us(ts)
        late = us is not None and arrived_us - (arrived_us // 86_400_000_000 * 86_400_000_000 + us) > 30_000_000
        row = (ts, sid, vals["cpu_pct" if topic == "topic-cpu" else "mem_pct"])
        (all_cpu if topic == "topic-cpu" else all_mem).append(row)
        if not late:
            (on_cpu if topic == "topic-cpu" else on_mem).append(row)
    on, final = brute.batch_cpu_mem(on_cpu, on_mem), brute.batch_cpu_mem(all_cpu, all_mem)
    expect = set()
    for k in on.keys() | final.keys():
        a, b = on.get(k), final.get(k)
        if a != b:
            a, b = a or (None, None, None), b or (None, None, None)
            expect.add((k[0], brute.clock_text(k[1]), a[0], b[0], a[1], b[1], a[2], b[2]))
    got = {tuple(r) for r in alert_analytics.late_data_report_corrections(spark, medium_dir).collect()}
    assert got == expect


def test_consumers_land_every_decodable_message_of_their_topics(spark, small_dir):
    expect_cm, expect_nd = Counter(), Counter()
    for topic, part, off, _, ts, sid, vals in _decoded(small_dir):
        row = (topic, part, off, ts, sid)
        if topic in ("topic-cpu", "topic-mem"):
            expect_cm[row + (vals.get("cpu_pct"), vals.get("mem_pct"))] += 1
        else:
            expect_nd[row + (vals.get("net_in"), vals.get("net_out"), vals.get("disk_io"))] += 1
    assert Counter(tuple(r) for r in messages.land_cpu_mem_messages(spark, small_dir).collect()) == expect_cm
    assert Counter(tuple(r) for r in messages.land_net_disk_messages(spark, small_dir).collect()) == expect_nd


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ingest_end_to_end_round_trips_every_row(spark, scale):
    import duckdb

    small_dir = data_dir(scale)
    wide = duckdb.sql(f"SELECT ts, server_id, cpu_pct, mem_pct, net_in, net_out, disk_io FROM read_parquet('{small_dir}/host_metrics.parquet')").fetchall()
    fams = {"cpu": ["cpu_pct"], "mem": ["mem_pct"], "net": ["net_in", "net_out"], "disk": ["disk_io"]}
    names = ["cpu_pct", "mem_pct", "net_in", "net_out", "disk_io"]
    expect = Counter()
    for ts, sid, *vals in wide:
        typed = dict(zip(names, [None if v is None else _num(v) for v in vals]))
        for fam, ms in fams.items():
            expect[(fam, ts, sid) + tuple(typed[m] if m in ms else None for m in names)] += 1
    got = Counter(tuple(r) for r in messages.ingest_host_metrics_end_to_end(spark, small_dir).collect())
    assert got == expect


def test_heavy_hitters_keep_their_bounds(spark, medium_dir):
    import duckdb

    from hostpulse.plans import rollups

    counts = dict(duckdb.sql(f"SELECT server_id, count(*) FROM read_parquet('{medium_dir}/host_metrics.parquet') WHERE server_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.server_id: r.rows_estimate for r in rollups.approx_heavy_hitter_servers(spark, medium_dir).collect()}
    assert {s for s, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[s] > 0.009 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_delivery_latency_percentiles_keep_their_rank_bounds(spark, medium_dir):
    import math

    delays = {}
    for topic, _, _, arrived_us, ts, _, _ in _decoded(medium_dir):
        us = brute.clock_us(ts)
        if us is not None:
            delays.setdefault(topic, []).append((arrived_us - (arrived_us // 86_400_000_000 * 86_400_000_000 + us)) / 1e6)
    got = {r.topic: r for r in messages.approx_delivery_latency_percentiles(spark, medium_dir).collect()}
    assert got.keys() == delays.keys()
    for topic, vals in delays.items():
        vals.sort()
        n = len(vals)
        assert got[topic].n == n
        for q, p in ((0.5, got[topic].p50), (0.95, got[topic].p95), (0.99, got[topic].p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - p) < 1e-9]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_streaming_publish_equals_batch_publish(spark, small_dir):
    from hostpulse.streaming import jobs

    batch = Counter(tuple(r) for r in messages.publish_metric_messages(spark, small_dir).drop("msg_value").collect())
    stream = Counter(tuple(r) for r in jobs.stream_publish_metric_messages(spark, small_dir).collect())
    assert stream == batch


def test_landed_family_files_are_headed_in_fixed_order(spark, small_dir):
    import glob
    import os

    from hostpulse.session import checkpoint_root

    messages.land_net_disk_messages(spark, small_dir)
    root = checkpoint_root(spark).replace("file:", "")
    runs = sorted(glob.glob(os.path.join(root, "hostpulse", "land_net_disk", "*", "landed")), key=os.path.getmtime)
    for fam, header in (("net", "ts,server_id,net_in,net_out"), ("disk", "ts,server_id,disk_io")):
        parts = [p for p in glob.glob(os.path.join(runs[-1], fam, "*", "part-*.csv")) if os.path.getsize(p) > 0]
        assert parts
        assert all(open(p, encoding="utf-8").readline().rstrip("\n") == header for p in parts)


def test_rows_are_repeated_in_blocks(spark):
    rows = spark.createDataFrame([("a", 0), ("b", 1), ("c", 10), ("d", 11)], "x string, n int")
    assert Counter(r.x for r in messages._times(rows, "n", at_once=5).collect()) == {"b": 1, "c": 10, "d": 11}
