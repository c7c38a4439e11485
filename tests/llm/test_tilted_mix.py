"""Document rates tilted by length, against a plain solution of the same problem."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hostpulse.llm import mixing


def solved_rates(sizes, target):
    """Rates 2 / (1 + exp(-b * size)) that add up to the target, with b found by halving."""
    low, high = -50.0, 50.0
    rates = lambda b: [2 / (1 + math.exp(min(-b * s, 700))) for s in sizes]
    for _ in range(200):
        b = (low + high) / 2
        low, high = (b, high) if sum(r * s for r, s in zip(rates(b), sizes)) < target else (low, b)
    return rates(low)


@pytest.mark.parametrize("share", [0.02, 0.4, 1.0, 1.3, 1.97])
def test_rates_solve_the_entropy_problem(spark, share):
    rng = random.Random(1)
    # Few sizes with many documents each, so that rounding hardly shows, and one very long document.
    rows = [(i, "s", rng.choice([3, 10, 40, 200])) for i in range(4000)] + [(4000, "s", 20_000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(frame, F.col("size"), lambda sizes: {"s": share * sizes["s"]}, even_lengths=False).collect()
    target = share * sum(r[2] for r in rows)
    assert sum(r.size * r.copies for r in found) == pytest.approx(target, abs=3)
    expect, got = defaultdict(list), defaultdict(list)
    for (_, _, size), rate in zip(rows, solved_rates([r[2] for r in rows], target)):
        expect[size].append(rate)
    for r in found:
        got[r.size].append(r.copies)
    for size in (3, 10, 40, 200):
        # The long document is taken whole or not at all; the others make up for it.
        slack = 20_000 / size / len(got[size]) if size == 200 else 0.02
        assert sum(got[size]) / len(got[size]) == pytest.approx(sum(expect[size]) / len(expect[size]), abs=slack)


def test_many_sources_share_by_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_NAMED_SOURCES", 10)
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "", *[f"site{n}" for n in range(300)]]), rng.choice([0, 1, 5, 30, 400])) for i in range(6000)]
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(frame, F.col("size"), even_lengths=False).collect()
    targets = mixing.weighted_targets(sizes)
    for r in found:
        source = rows[r.id][1]
        taken[source] += r.size * r.copies
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source]) and 0 <= r.copies <= 2
    assert len(found) == len(rows) and all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    with pytest.raises(ValueError):
        mixing.mix_sources(frame, F.col("size"), mixing.weighted_targets)


def test_rows_without_ids_are_mixed_like_others(spark):
    frame = spark.createDataFrame([(None, "s", 10)] * 100, "doc_id long, source string, size long")
    found = mixing.mix_sources(frame, F.col("size"), lambda sizes: {"s": 300}, even_lengths=False).collect()
    assert sorted(r.copies for r in found) == [0] * 70 + [1] * 30
