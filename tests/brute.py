"""Plain-Python reference implementations used to check the distributed jobs on small inputs."""

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb

CLOCK = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\r\x0b\x0c"
REQUIRED = {"topic-cpu": ["cpu_pct"], "topic-mem": ["mem_pct"], "topic-net": ["net_in", "net_out"], "topic-disk": ["disk_io"]}


def read_log(folder, table="topic_log"):
    return duckdb.sql(
        f"SELECT topic, kafka_partition, kafka_offset, epoch_us(arrived_at) AS arrived_us, msg_value "
        f"FROM read_parquet('{folder}/{table}.parquet')"
    ).fetchall()


def clock_us(text):
    if not isinstance(text, str):
        return None
    t = text.strip(WS)
    if not CLOCK.fullmatch(t):
        return None
    h, m, rest = t.split(":")
    s, _, frac = rest.partition(".")
    return ((int(h) * 60 + int(m)) * 60 + int(s)) * 1_000_000 + int(frac.ljust(6, "0") or 0)


def measure(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v) if math.isfinite(float(v)) else None
    if isinstance(v, str) and DECIMAL.fullmatch(v.strip(WS)):
        f = float(v.strip(WS))
        return f if math.isfinite(f) else None
    return None


def decode(topic, value):
    """(status, ts, server_id, {measure: value}) of one message."""
    if value is None:
        return "not_json", None, None, {}
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", None, None, {}
    if not isinstance(obj, dict):
        return "not_json", None, None, {}
    need = ["ts", "server_id"] + REQUIRED.get(topic, [])
    if any(k not in obj for k in need):
        return "missing_key", None, None, {}
    ts = obj["ts"] if isinstance(obj["ts"], str) else None
    sid = obj["server_id"] if isinstance(obj["server_id"], str) else None
    return "ok", ts, sid, {m: measure(obj[m]) for m in REQUIRED.get(topic, [])}


def consumed(folder, topics):
    """Decodable messages of ``topics`` with a parsable ts, in consumption order, with event time."""
    out = []
    for topic, part, off, arrived_us, value in read_log(folder):
        if topic not in topics:
            continue
        status, ts, sid, vals = decode(topic, value)
        us = clock_us(ts)
        if status != "ok" or us is None:
            continue
        day = arrived_us // 86_400_000_000 * 86_400_000_000
        out.append(dict(topic=topic, part=part, off=off, arrived_us=arrived_us, event_us=day + us, server_id=sid, **vals))
    out.sort(key=lambda r: (r["arrived_us"], r["topic"], r["part"], r["off"]))
    return out


def flag_late(rows, delay_us=30_000_000):
    latest = None
    for r in rows:
        r["late"] = latest is not None and r["event_us"] < latest - delay_us
        r["lag_us"] = latest - r["event_us"] if r["late"] else None
        latest = r["event_us"] if latest is None else max(latest, r["event_us"])
    return rows


def half_up(x, places=2):
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def exact(v):
    return None if v is None else half_up(Decimal(repr(v)), 6)


def cpu_mem_windows(rows):
    """Streaming CPU/memory report rows over kept messages: {(server, start_us): (avg_cpu, avg_mem, alert)}."""
    cpu, mem = defaultdict(list), defaultdict(list)
    for r in rows:
        if r["late"] or r["server_id"] is None:
            continue
        key = (r["server_id"], r["event_us"])
        if r["topic"] == "topic-cpu":
            cpu[key].append(exact(r["cpu_pct"]))
        elif r["topic"] == "topic-mem":
            mem[key].append(exact(r["mem_pct"]))
    acc = defaultdict(lambda: [[], []])
    for key in cpu.keys() & mem.keys():
        base = key[1] // 10_000_000 * 10_000_000
        for i in range(3):
            a = acc[(key[0], base - i * 10_000_000)]
            for c in cpu[key]:
                for m in mem[key]:
                    a[0].append(c)
                    a[1].append(m)
    out = {}
    for k, (cs, ms) in acc.items():
        cs = [c for c in cs if c is not None]
        ms = [m for m in ms if m is not None]
        ac = half_up(sum(cs) / len(cs)) if cs else None
        am = half_up(sum(ms) / len(ms)) if ms else None
        t1, t2 = Decimal("90.73"), Decimal("77.73")
        if ac is not None and am is not None and ac > t1 and am > t2:
            label = "High CPU + Memory stress"
        elif ac is not None and am is not None and ac > t1:
            label = "CPU spike suspected"
        elif ac is not None and am is not None and am > t2:
            label = "Memory saturation suspected"
        else:
            label = ""
        out[k] = (ac, am, label)
    return out


def clock_text(us):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us % 86_400_000_000)).strftime("%H:%M:%S")


def net_disk_windows(rows):
    """Streaming network/disk report rows over kept messages: {(server, start_us): (max_net_in, max_disk_io, alert)}."""
    net, disk = defaultdict(list), defaultdict(list)
    for r in rows:
        if r["late"] or r["server_id"] is None:
            continue
        key = (r["server_id"], r["event_us"])
        if r["topic"] == "topic-net":
            net[key].append(exact(r["net_in"]))
        elif r["topic"] == "topic-disk":
            disk[key].append(exact(r["disk_io"]))
    acc = defaultdict(lambda: [[], []])
    for key in net.keys() & disk.keys():
        base = key[1] // 10_000_000 * 10_000_000
        for i in range(3):
            a = acc[(key[0], base - i * 10_000_000)]
            a[0] += [v for v in net[key] if v is not None]
            a[1] += [v for v in disk[key] if v is not None]
    out = {}
    t1, t2 = Decimal("4672.74"), Decimal("4519.4")
    for k, (ns, ds) in acc.items():
        n = half_up(max(ns)) if ns else None
        d = half_up(max(ds)) if ds else None
        if n is not None and d is not None and n > t1 and d > t2:
            label = "Network flood + Disk thrash suspected"
        elif n is not None and d is not None and n > t1:
            label = "Possible DDoS"
        elif n is not None and d is not None and d > t2:
            label = "Disk thrash suspected"
        else:
            label = ""
        out[k] = (n, d, label)
    return out


def cpu_minutes(rows):
    """{(server, minute_start_us): (readings, avg_cpu)} over kept cpu messages."""
    acc = defaultdict(list)
    for r in rows:
        if r["late"] or r["server_id"] is None:
            continue
        acc[(r["server_id"], r["event_us"] // 60_000_000 * 60_000_000)].append(exact(r["cpu_pct"]))
    out = {}
    for k, vals in acc.items():
        present = [v for v in vals if v is not None]
        out[k] = (len(vals), half_up(sum(present) / len(present)) if present else None)
    return out


def batch_cpu_mem(cpu_rows, mem_rows):
    """The batch CPU/memory report over (ts text, server, value) rows: {(server, start_us): (avg_cpu, avg_mem, alert)}."""
    def keyed(rows):
        out = defaultdict(list)
        for ts, sid, v in rows:
            us = clock_us(ts)
            if us is None or sid is None:
                continue
            out[(sid, us)].append(exact(v))
        return out

    cpu, mem = keyed(cpu_rows), keyed(mem_rows)
    pairs = cpu.keys() & mem.keys()
    if not pairs:
        return {}
    first = min(k[1] for k in pairs)
    acc = defaultdict(lambda: [[], []])
    for key in pairs:
        base = key[1] // 10_000_000 * 10_000_000
        for i in range(3):
            start = base - i * 10_000_000
            if start < first:
                continue
            a = acc[(key[0], start)]
            for c in cpu[key]:
                for m in mem[key]:
                    a[0].append(c)
                    a[1].append(m)
    rows = []
    for (sid, start), (cs, ms) in acc.items():
        rows.append({"late": False, "server_id": sid, "event_us": None, "k": (sid, start), "cs": cs, "ms": ms})
    out = {}
    for r in rows:
        cs = [c for c in r["cs"] if c is not None]
        ms = [m for m in r["ms"] if m is not None]
        ac = half_up(sum(cs) / len(cs)) if cs else None
        am = half_up(sum(ms) / len(ms)) if ms else None
        t1, t2 = Decimal("90.73"), Decimal("77.73")
        if ac is not None and am is not None and ac > t1 and am > t2:
            label = "High CPU + Memory stress"
        elif ac is not None and am is not None and ac > t1:
            label = "CPU spike suspected"
        elif ac is not None and am is not None and am > t2:
            label = "Memory saturation suspected"
        else:
            label = ""
        out[r["k"]] = (ac, am, label)
    return out
