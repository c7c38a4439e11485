"""The status of every server, against the windows of a plain-Python version."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hostpulse.sources import tables
from hostpulse.streaming import jobs
from hostpulse.streaming.fleet_status import FleetStatus

import brute
from conftest import data_dir
from test_dated import EPOCH, _micros

PAIRS = ((("topic-cpu", "topic-mem"), brute.cpu_mem_windows), (("topic-net", "topic-disk"), brute.net_disk_windows))


def expected(folder):
    samples = set()
    for topic, _, _, _, value in brute.read_log(folder, "retry_log"):
        status, ts, server, values = brute.decode(topic, value)
        if status == "ok" and len(ts or "") > 10 and _micros(ts) is not None and server is not None:
            samples.add((topic, server, _micros(ts), *values.items()))
    seen = {}
    for _, server, us, *_ in samples:
        seen[server] = max(us, seen.get(server, us))
    time = lambda us: EPOCH + dt.timedelta(microseconds=us)
    rows = {s: [time(us), (max(seen.values()) - us) / 1e6] for s, us in seen.items()}
    for topics, windows_of in PAIRS:
        chosen = [s for s in samples if s[0] in topics]
        windows = windows_of([{"topic": t, "server_id": s, "event_us": us, "late": False, **dict(v)} for t, s, us, *v in chosen])
        one, other = ({s[1:3] for s in chosen if s[0] == t} for t in topics)
        newest = {}
        for server, us in one & other:
            newest[server] = max(us, newest.get(server, us))
        for server, row in rows.items():
            start = newest[server] // 10_000_000 * 10_000_000 - 20_000_000 if server in newest else None
            row += [None] * 4 if start is None else [time(start), *windows[server, start]]
    return {(s, *row) for s, row in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_of_every_server(spark, scale):
    found = [tuple(r) for r in jobs.stream_fleet_status(spark, data_dir(scale)).collect()]
    assert found and len(set(found)) == len(found) and set(found) == expected(data_dir(scale))


def test_order_and_batches_do_not_matter(spark, small_dir, tmp_path):
    log = tables.read_table(spark, small_dir, "retry_log")
    job = FleetStatus(str(tmp_path))
    stored = []
    # The latest messages come first, and one batch is done again.
    for batch_id, part in enumerate((3, 0, 2, 1)):
        rows = log.withColumn("part", F.ntile(4).over(Window.orderBy("arrived_at"))).where(F.col("part") == part + 1).drop("part")
        for _ in range(2 if part == 2 else 1):
            job.process(rows, batch_id)
        stored.append(job.samples.latest(spark).count())
    assert {tuple(r) for r in job.result(spark).collect()} == expected(small_dir)
    assert max(stored) < log.count() / 2
