"""Anomaly scores, forecasts and the 32-bit variant against NumPy computations of the same definitions."""

import math
from collections import defaultdict

import numpy as np

from hostpulse.plans import models, reports
from hostpulse.functions.clock import format_clock


def test_anomaly_scores_match_numpy_mahalanobis(spark, small_dir):
    feats = models.window_features(spark, small_dir).select(
        "server_id", format_clock("window_start").alias("window_start"), *models.FEATURES
    ).collect()
    complete = np.array([[r[f] for f in models.FEATURES] for r in feats if all(r[f] is not None for f in models.FEATURES)])
    mean = complete.mean(axis=0)
    inv = np.linalg.pinv(np.cov(complete, rowvar=False, bias=True))
    expect = {}
    for r in feats:
        x = [r[f] for f in models.FEATURES]
        if any(v is None for v in x):
            expect[(r.server_id, r.window_start)] = None
        else:
            d = np.array(x) - mean
            expect[(r.server_id, r.window_start)] = math.sqrt(max(float(d @ inv @ d), 0.0))
    got = {(r.server_id, r.window_start): r.score for r in models.multivariate_anomaly_scores(spark, small_dir).collect()}
    assert got.keys() == expect.keys()
    for k, v in expect.items():
        assert (got[k] is None) == (v is None)
        if v is not None:
            assert abs(got[k] - v) <= 1e-6 * max(1.0, v)


def test_forecast_matches_numpy_least_squares(spark, small_dir):
    minutes = defaultdict(dict)
    for r in models.minute_cpu(spark, small_dir).collect():
        minutes[r.server_id][r.t] = r.y
    expect = {}
    for sid, series in minutes.items():
        last = max(series)
        pts = [(t - last, y) for t, y in series.items() if t > last - 30]
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts], dtype=float)
        if len(pts) > 1 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
        else:
            slope, intercept = 0.0, float(y.mean())
        for h in range(1, 6):
            expect[(sid, h)] = round(min(100.0, max(0.0, intercept + slope * h)), 2)
    got = {(r.server_id, r.minutes_ahead): r.predicted_avg_cpu for r in models.cpu_load_forecast(spark, small_dir).collect()}
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) <= 0.010001 for k in expect)


def test_float32_variant_matches_numpy(spark, small_dir):
    import duckdb

    def load(table, col):
        rows = duckdb.sql(f"SELECT ts, server_id, {col} FROM read_parquet('{small_dir}/{table}.parquet')").fetchall()
        from brute import CLOCK, DECIMAL, WS

        out = defaultdict(list)
        for ts, sid, v in rows:
            t = ts.strip(WS) if ts else None
            if not t or not CLOCK.fullmatch(t) or sid is None:
                continue
            val = None
            if v is not None and DECIMAL.fullmatch(v.strip(WS)):
                f = np.float32(float(v.strip(WS)))
                val = None if not np.isfinite(f) else float(f)
            out[(sid, t)].append(val)
        return out

    cpu, mem = load("cpu_landed", "cpu_pct"), load("mem_landed", "mem_pct")
    got = {(r.server_id, r.window_start): (r.avg_cpu, r.avg_mem) for r in reports.cpu_mem_alerts_float32(spark, small_dir).collect()}
    ref = {(r.server_id, r.window_start): (float(r.avg_cpu) if r.avg_cpu is not None else None) for r in reports.cpu_mem_report(spark, small_dir).collect()}
    assert got.keys() == ref.keys()
    sums = defaultdict(lambda: [0.0, 0])
    for key in cpu.keys() & mem.keys():
        sid, t = key
        h, m, s = t.split(".")[0].split(":")
        sec = int(h) * 3600 + int(m) * 60 + int(s)
        for i in range(3):
            start = sec // 10 * 10 - 10 * i
            label = f"{start // 3600 % 24:02d}:{start // 60 % 60:02d}:{start % 60:02d}"
            for c in cpu[key]:
                for _ in mem[key]:
                    if c is not None:
                        sums[(sid, label)][0] += c
                        sums[(sid, label)][1] += 1
    for k, (avg_cpu, _) in got.items():
        total, n = sums[k]
        if n == 0:
            assert avg_cpu is None
            continue
        mean = total / n
        lo, hi = math.floor(mean * 100 + 0.5 - 1e-7) / 100, math.floor(mean * 100 + 0.5 + 1e-7) / 100
        assert lo - 1e-9 <= avg_cpu <= hi + 1e-9
