"""Distributed building blocks against direct computations on small, irregular inputs."""

import random
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hostpulse.model import SlidingWindow
from hostpulse.operators.ordering import number_rows, running_total
from hostpulse.operators.sequences import with_previous
from hostpulse.operators.statistics import exact_median
from hostpulse.operators.windows import sliding_aggregate


def test_exact_median_matches_python(spark):
    rng = random.Random(7)
    rows = []
    for key in ("hot", "a", "b", "single", "pair"):
        n = {"hot": 4000, "a": 7, "b": 50, "single": 1, "pair": 2}[key]
        for _ in range(n):
            rows.append((key, round(rng.choice([rng.uniform(0, 5), rng.uniform(0, 100), 2.5]), 3)))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v", bucket_width=1.0).collect()}
    expect = {}
    for key in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == key and v is not None]
        if vals:
            expect[key] = statistics.median(vals)
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-9 for k in expect)


def test_with_previous_crosses_bucket_edges(spark):
    # Instants of two hosts, spread so that many consecutive pairs straddle bucket edges.
    rng = random.Random(3)
    rows = []
    for host in ("h1", "h2"):
        t = 0
        for _ in range(300):
            t += rng.choice([1, 7, 59, 61, 130, 900])
            rows.append((host, t))
    df = spark.createDataFrame(rows, "server_id string, s long").select(
        "server_id", F.timestamp_seconds("s").cast("timestamp_ntz").alias("ts"), "s"
    )
    got = {(r.server_id, r.s): r.prev_s for r in with_previous(df, ["server_id"], "ts", ["s"], bucket_seconds=60).collect()}
    expect = {}
    for host in ("h1", "h2"):
        times = sorted(s for h, s in rows if h == host)
        for i, s in enumerate(times):
            expect[(host, s)] = times[i - 1] if i else None
    assert got == expect


def test_number_rows_is_consecutive_in_order(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"))
    got = sorted((r.row_no, r.x) for r in number_rows(df.repartition(7), ["x"]).collect())
    assert got == [(i + 1, i) for i in range(5000)]


def test_spaced_first_rows_matches_greedy_pass(spark, tmp_path):
    from hostpulse.operators.sequences import spaced_first_rows

    rng = random.Random(11)
    rows = []
    for g in range(6):
        t = 0
        after = None if g % 2 else 5
        for i in range(rng.choice([1, 3, 40, 400])):
            t += rng.choice([0, 1, 2, 3, 7, 15])
            rows.append((f"g{g}", t, i, after))
    df = spark.createDataFrame(rows, "grp string, t long, id int, after long")
    got = {(r.grp, r.id) for r in spaced_first_rows(df, ["grp"], "t", ["grp", "id"], 10, "after", str(tmp_path / "w")).collect()}
    expect = set()
    for g in {r[0] for r in rows}:
        last = next(r[3] for r in rows if r[0] == g)
        for grp, t, i, _ in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
            if last is None or t - last > 10:
                expect.add((grp, i))
                last = t
    assert got == expect


def test_report_does_not_depend_on_row_order_or_partitioning(spark, small_dir):
    from hostpulse.model import CPU_MEM_RULE
    from hostpulse.operators import reports as R
    from hostpulse.operators.alerts import sorted_report
    from hostpulse.sources import tables

    cpu, mem = tables.landed(spark, small_dir, "cpu"), tables.landed(spark, small_dir, "mem")
    base = sorted_report(R.cpu_mem_frame(cpu, mem), CPU_MEM_RULE).collect()
    shuffled = sorted_report(
        R.cpu_mem_frame(cpu.orderBy(F.rand(5)).repartition(5), mem.orderBy(F.rand(9)).repartition(3)), CPU_MEM_RULE
    ).collect()
    assert shuffled == base


def test_split_encode_decode_rejoin_gives_the_wide_rows(spark, small_dir):
    from hostpulse.functions.messages import decode_messages
    from hostpulse.plans.messages import split_families, typed_wide
    from hostpulse.sources import tables

    wide = typed_wide(tables.host_metrics(spark, small_dir)).where(F.col("ts").isNotNull() & F.col("server_id").isNotNull())
    unique = wide.groupBy("ts", "server_id").count().where("count = 1").drop("count")
    wide = wide.join(unique, ["ts", "server_id"])
    decoded = decode_messages(split_families(wide).select("topic", "msg_value"))
    measures = ["cpu_pct", "mem_pct", "net_in", "net_out", "disk_io"]
    rejoined = decoded.groupBy("ts", "server_id").agg(*[F.max(m).alias(m) for m in measures], F.count(F.lit(1)).alias("n"))
    assert rejoined.where("n <> 4").count() == 0
    key = ["ts", "server_id"]
    left = sorted(tuple(r) for r in rejoined.select(*key, *measures).collect())
    right = sorted(tuple(r) for r in wide.select(*key, *measures).collect())
    assert left == right


def test_running_total_adds_up_amounts_in_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), i, rng.randint(0, 9)) for i in range(5000)]
    got = running_total(spark.createDataFrame(rows, "k string, v int, n int").repartition(7), ["k", F.col("v").desc()], "n", "upto").collect()
    total, expect = 0, {}
    for k, v, n in sorted(rows, key=lambda r: (r[0], -r[1])):
        total += n
        expect[k, v] = total
    assert len(got) == len(rows) and {(r.k, r.v): r.upto for r in got} == expect


@pytest.mark.parametrize("size, slide", [(30, 10), (25, 10), (10, 10), (7, 3), (900, 10)])
def test_sliding_aggregate_matches_each_window(spark, size, slide):
    rng = random.Random(size)
    rows = [(rng.choice("ab"), rng.randint(0, 4000), rng.randint(0, 99)) for _ in range(500)]
    keyed = spark.createDataFrame(rows, "server_id string, s long, v int").select(
        "server_id", F.timestamp_seconds("s").cast("timestamp_ntz").alias("ts"), F.col("v").alias("v_sum"), F.lit(1).alias("v_cnt"), F.col("v").alias("w_max")
    )
    found = sliding_aggregate(keyed, ["v"], ["w"], SlidingWindow(size, slide)).collect()
    expect = {}
    for host, s, v in rows:
        for start in range(s // slide * slide, s - size, -slide):
            total, count, most = expect.get((host, start), (0, 0, 0))
            expect[host, start] = (total + v, count + 1, max(most, v))
    epoch = datetime(1970, 1, 1)
    got = {(r.server_id, int((r.window_start - epoch).total_seconds())): (r.v_sum, r.v_cnt, r.w_max) for r in found}
    assert got == expect and len(found) == len(expect)
    assert all((r.window_end - r.window_start).total_seconds() == size for r in found)
