"""Correlation of paired measures, for values of any size and repeated keys."""

import numpy as np
import pytest

from hostpulse.plans.alert_analytics import pair_correlation


def test_correlation_of_tiny_huge_constant_and_repeated_values(spark):
    clock = lambda i: f"10:00:{i:02d}"
    series = {
        "tiny": [(f"{i}e-8", str(i + 50)) for i in range(1, 6)],
        "huge": [("1e30" if i == 3 else str(i), str((i * 7) % 5)) for i in range(8)],
        "far": [(str(1e9 + i * 1e-3), str(-i)) for i in range(9)],
        "flat": [("87.3", str(i)) for i in range(5)],
        "single": [("1", "2")],
        "nulls": [("nan", "2"), ("1", None)],
    }
    cpu = [(clock(i), s, x) for s, values in series.items() for i, (x, _) in enumerate(values)]
    mem = [(clock(i), s, y) for s, values in series.items() for i, (_, y) in enumerate(values)]
    again = [(clock(i % 3), "repeated", str(v)) for i, v in enumerate([3, 8, 1, 5, 9])], [(clock(i % 3), "repeated", str(v)) for i, v in enumerate([2, 6, 4, 7])]
    found = pair_correlation(
        spark.createDataFrame(cpu + again[0], "ts string, server_id string, cpu_pct string"),
        spark.createDataFrame(mem + again[1], "ts string, server_id string, mem_pct string"),
    )
    got = {r.server_id: (r.pairs, r.correlation) for r in found.collect()}
    for name in ("tiny", "huge", "far"):
        x, y = np.array(series[name], float).T
        assert got.pop(name) == (len(x), pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6))
    pairs = np.array([(float(x), float(y)) for t, _, x in again[0] for u, _, y in again[1] if t == u])
    assert got.pop("repeated") == (len(pairs), pytest.approx(np.corrcoef(pairs.T)[0, 1]))
    assert got == {"flat": (5, None), "single": (1, None)}
