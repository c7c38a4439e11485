"""Hand-computed cases of the two alert reports."""

from decimal import Decimal

import pytest

from hostpulse.model import CPU_MEM_RULE, NET_DISK_RULE
from hostpulse.operators import reports as R
from hostpulse.operators.alerts import sorted_report


def _table(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def cpu_mem(spark, cpu_rows, mem_rows):
    cpu = _table(spark, cpu_rows, ["ts", "server_id", "cpu_pct"])
    mem = _table(spark, mem_rows, ["ts", "server_id", "mem_pct"])
    return [tuple(r) for r in sorted_report(R.cpu_mem_frame(cpu, mem), CPU_MEM_RULE).collect()]


def net_disk(spark, net_rows, disk_rows):
    net = _table(spark, net_rows, ["ts", "server_id", "net_in", "net_out"])
    disk = _table(spark, disk_rows, ["ts", "server_id", "disk_io"])
    return [tuple(r) for r in sorted_report(R.net_disk_frame(net, disk), NET_DISK_RULE).collect()]


D = Decimal


def test_labels_and_null_measures(spark):
    wide = [
        ("20:54:00", "s1", "95.0", "80.0", "4700.0", "1.0", "4600.0"),
        ("20:54:00", "s2", "95.0", "77.73", "4700.0", "1.0", "4519.4"),
        ("20:54:00", "s3", "90.73", "80.0", "4672.74", "1.0", "4600.0"),
        ("20:54:00", "s4", "90.734", "77.734", "4672.744", "1.0", "4519.404"),
        ("20:54:00", "s5", "95.0", "", "4700.0", "1.0", ""),
    ]
    cm = cpu_mem(spark, [(w[0], w[1], w[2]) for w in wide], [(w[0], w[1], w[3]) for w in wide])
    labels = {r[0]: r[5] for r in cm if r[1] == "20:54:00"}
    assert labels == {
        "s1": "High CPU + Memory stress",
        "s2": "CPU spike suspected",
        "s3": "Memory saturation suspected",
        "s4": "",
        "s5": "",
    }
    nd = net_disk(spark, [(w[0], w[1], w[4], w[5]) for w in wide], [(w[0], w[1], w[6]) for w in wide])
    labels = {r[0]: r[5] for r in nd if r[1] == "20:54:00"}
    assert labels == {
        "s1": "Network flood + Disk thrash suspected",
        "s2": "Possible DDoS",
        "s3": "Disk thrash suspected",
        "s4": "",
        "s5": "",
    }
    s5 = [r for r in cm if r[0] == "s5" and r[1] == "20:54:00"][0]
    assert s5[3] == D("95.00") and s5[4] is None


def test_half_open_windows(spark):
    rows = cpu_mem(spark, [("20:54:00", "s", "10"), ("20:54:30", "s", "50")], [("20:54:00", "s", "1"), ("20:54:30", "s", "1")])
    assert [(r[1], r[2], r[3]) for r in rows] == [
        ("20:54:00", "20:54:30", D("10.00")),
        ("20:54:10", "20:54:40", D("50.00")),
        ("20:54:20", "20:54:50", D("50.00")),
        ("20:54:30", "20:55:00", D("50.00")),
    ]


def test_off_grid_start_is_trimmed(spark):
    rows = cpu_mem(spark, [("20:54:05", "s", "100"), ("20:54:10", "s", "10")], [("20:54:05", "s", "1"), ("20:54:10", "s", "1")])
    assert [(r[1], r[3]) for r in rows] == [("20:54:10", D("10.00"))] + [(r[1], r[3]) for r in rows[1:]]
    assert rows[0][1] == "20:54:10"


def test_late_starting_server_keeps_leading_windows(spark):
    rows = cpu_mem(spark, [("20:54:00", "s1", "1"), ("20:55:00", "s2", "1")], [("20:54:00", "s1", "1"), ("20:55:00", "s2", "1")])
    assert [r[0] for r in rows].count("s1") == 1
    assert [r[0] for r in rows].count("s2") == 3


def test_no_partner_gives_empty_report(spark):
    assert cpu_mem(spark, [("20:54:00", "s", "1")], [("20:54:01", "s", "1")]) == []


def test_duplicate_key_multiplies_pairs(spark):
    rows = cpu_mem(
        spark,
        [("20:54:00", "s", "10"), ("20:54:05", "s", "40")],
        [("20:54:00", "s", "1"), ("20:54:00", "s", "1"), ("20:54:05", "s", "1")],
    )
    assert rows[0][1] == "20:54:00" and rows[0][3] == D("20.00")


def test_half_cent_tie_rounds_up_and_breaches(spark):
    rows = cpu_mem(spark, [("20:54:00", "s", "90.73"), ("20:54:05", "s", "90.74")], [("20:54:00", "s", "1"), ("20:54:05", "s", "1")])
    assert rows[0][3] == D("90.74") and rows[0][5] == "CPU spike suspected"


def test_exact_mean_just_below_half_cent(spark):
    # Pair weights from a repeated key put the exact mean 1e-11 below 0.005,
    # closer to the half cent than a six-place quotient can tell apart.
    from pyspark.sql import functions as F

    weight = 100_000
    cpu = _table(spark, [("20:54:00", "s", "0.005"), ("20:54:01", "s", "0.004999")], ["ts", "server_id", "cpu_pct"])
    mem = spark.range(weight - 1).select(F.lit("20:54:00").alias("ts"), F.lit("s").alias("server_id"), F.lit("1").alias("mem_pct"))
    mem = mem.unionByName(_table(spark, [("20:54:01", "s", "1")], ["ts", "server_id", "mem_pct"]))
    rows = [tuple(r) for r in sorted_report(R.cpu_mem_frame(cpu, mem), CPU_MEM_RULE).collect()]
    assert rows[0][1] == "20:54:00" and rows[0][3] == D("0.00")


def test_separate_peaks_combine(spark):
    rows = net_disk(spark, [("20:54:00", "s", "4700", "0"), ("20:54:05", "s", "1", "0")], [("20:54:00", "s", "1"), ("20:54:05", "s", "4600")])
    assert rows[0][1] == "20:54:00"
    assert rows[0][3:] == (D("4700.00"), D("4600.00"), "Network flood + Disk thrash suspected")


def test_midnight_clock_text(spark):
    rows = net_disk(spark, [("23:59:55", "s", "1", "0"), ("00:00:05", "s", "1", "0")], [("23:59:55", "s", "1"), ("00:00:05", "s", "1")])
    starts = [r[1] for r in rows]
    assert sorted(starts) == ["23:59:30", "23:59:40", "23:59:40", "23:59:50", "23:59:50"]


def test_sort_order_is_text(spark):
    rows = cpu_mem(spark, [("20:54:00", "server_2", "1"), ("20:54:00", "server_10", "1")], [("20:54:00", "server_2", "1"), ("20:54:00", "server_10", "1")])
    assert rows[0][0] == "server_10"


@pytest.mark.parametrize("bad", ["oops", "nan", "inf", ""])
def test_bad_measures_become_null(spark, bad):
    rows = cpu_mem(spark, [("20:54:00", "s", bad)], [("20:54:00", "s", "80")])
    assert rows[0][3] is None and rows[0][4] == D("80.00") and rows[0][5] == ""
