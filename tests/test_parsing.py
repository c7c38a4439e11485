"""Parsing of clock text, measures and message payloads."""

import datetime as dt
import decimal
from decimal import Decimal

from pyspark.sql import functions as F

from hostpulse.functions.messages import decode_messages, encode_payload
from hostpulse.functions.parsing import clock_micros, parse_clock, parse_decimal, parse_double, parse_float32
from hostpulse.model import CPU, NET


def _one(spark, col, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_clock_text(spark):
    texts = ["17:00:05", " 17:00:05 ", "17:00:05.5", "17:00:05.123456", "17:00:05.1234567", "25:00:00",
             "24:00:00", "17:61:30", "7:5:3", "18:00", "n/a", "", None, "23:59:59"]
    got = _one(spark, parse_clock("x"), texts)
    base = dt.datetime(1970, 1, 1)
    assert got == [
        base.replace(hour=17, second=5), base.replace(hour=17, second=5), base.replace(hour=17, second=5, microsecond=500000),
        base.replace(hour=17, second=5, microsecond=123456), None, None, None, None, None, None, None, None, None,
        base.replace(hour=23, minute=59, second=59),
    ]
    micros = _one(spark, clock_micros("x"), ["00:00:01.25", "23:59:59", "bad"])
    assert micros == [1_250_000, 86_399_000_000, None]


def test_measure_text(spark):
    texts = ["95.0", " 87.34999999999999 ", "1e3", "-0.02", "+.5", "oops", "N/A", "nan", "NaN", "inf", "-inf", "--", "", None, "1e400", "1.5d"]
    assert _one(spark, parse_double("x"), texts) == [95.0, 87.34999999999999, 1000.0, -0.02, 0.5] + [None] * 11
    dec = _one(spark, parse_decimal("x"), ["87.34999999999999", "1.0000005", "-1.0000005", "1e3", "nan"])
    assert dec == [Decimal("87.350000"), Decimal("1.000001"), Decimal("-1.000001"), Decimal("1000.000000"), None]
    f32 = _one(spark, parse_float32("x"), ["90.73", "inf"])
    assert abs(f32[0] - 90.73) < 1e-5 and f32[1] is None


def test_decode_statuses(spark):
    # Made-up payloads for the test, one per decoding case.
    rows = [
        ("topic-cpu", b'{"ts": "17:00:00", "server_id": "s1", "cpu_pct": 19.17}'),
        ("topic-cpu", b'{"server_id":"s1","cpu_pct":"20.61","ts":"17:00:01","agent":"x"}'),
        ("topic-cpu", b'{"ts": "17:00:02", "server_id": "s1", "cpu_pct": NaN}'),
        ("topic-cpu", b'{"ts": "17:00:03", "server_id": "s1", "cpu_pct": null}'),
        ("topic-cpu", b'{"ts": "17:00:04", "cpu_pct": 1.0}'),
        ("topic-cpu", b'{bad'),
        ("topic-cpu", b''),
        ("topic-cpu", b'{"ts": "17:4'),
        ("topic-net", b'{"ts": "17:00:05", "server_id": "h\\u00e9", "net_in": 1.5, "net_out": Infinity}'),
        ("topic-net", b'{"ts": "17:00:06", "server_id": "s1", "net_in": 1.5}'),
        ("topic-cpu", b'{"ts": 5, "server_id": "s1", "cpu_pct": 2}'),
        ("topic-cpu", None),
    ]
    df = spark.createDataFrame(rows, "topic string, msg_value binary")
    got = [tuple(r) for r in decode_messages(df).select("status", "ts", "server_id", "cpu_pct", "net_in", "net_out").collect()]
    assert got == [
        ("ok", "17:00:00", "s1", 19.17, None, None),
        ("ok", "17:00:01", "s1", 20.61, None, None),
        ("ok", "17:00:02", "s1", None, None, None),
        ("ok", "17:00:03", "s1", None, None, None),
        ("missing_key", None, None, None, None, None),
        ("not_json", None, None, None, None, None),
        ("not_json", None, None, None, None, None),
        ("not_json", None, None, None, None, None),
        ("ok", "17:00:05", "hé", None, 1.5, None),
        ("missing_key", None, None, None, None, None),
        ("ok", None, "s1", 2.0, None, None),
        ("not_json", None, None, None, None, None),
    ]


def test_encode_decode_round_trip(spark):
    df = spark.createDataFrame(
        [(" 17:00:00 ", "sé", 95.0, 4700.25, None), (None, None, None, 1e-5, 3.0)],
        "ts string, server_id string, cpu_pct double, net_in double, net_out double",
    )
    enc = df.select(
        F.lit("topic-cpu").alias("c_topic"), encode_payload(CPU).alias("cpu"), encode_payload(NET).alias("net"), "*"
    )
    cpu = enc.select(F.lit(CPU.topic).alias("topic"), F.col("cpu").alias("msg_value"))
    net = enc.select(F.lit(NET.topic).alias("topic"), F.col("net").alias("msg_value"))
    back = decode_messages(cpu.unionByName(net)).select("status", "ts", "server_id", "cpu_pct", "net_in", "net_out").collect()
    assert [tuple(r) for r in back] == [
        ("ok", " 17:00:00 ", "sé", 95.0, None, None),
        ("ok", None, None, None, None, None),
        ("ok", " 17:00:00 ", "sé", None, 4700.25, None),
        ("ok", None, None, None, 1e-5, 3.0),
    ]


def test_parsers_match_python_rules_on_generated_text(spark):
    import random

    import brute

    rng = random.Random(2024)
    alphabet = "0123456789+-.eE :naifNI\t"
    texts = []
    for _ in range(3000):
        kind = rng.random()
        if kind < 0.4:
            texts.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))))
        elif kind < 0.7:
            texts.append(f"{rng.choice(['', '+', '-'])}{rng.randint(0, 9999)}.{rng.randint(0, 999):0{rng.randint(1, 4)}d}{rng.choice(['', 'e3', 'E-2', 'e+1'])}")
        else:
            h, m, s = rng.randint(0, 26), rng.randint(0, 62), rng.randint(0, 62)
            frac = rng.choice(["", "." + str(rng.randint(0, 10**7))])
            texts.append(rng.choice(["", " "]) + f"{h:02d}:{m:02d}:{s:02d}{frac}" + rng.choice(["", " "]))
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = df.select("x", parse_double("x").alias("d"), parse_decimal("x").alias("e"), clock_micros("x").alias("us")).collect()
    for r in got:
        assert r.d == brute.measure(r.x), r.x
        assert r.us == brute.clock_us(r.x), r.x
        t = r.x.strip(brute.WS)
        exact = None
        if brute.DECIMAL.fullmatch(t):
            # Values beyond the type's range become its largest or smallest value.
            largest = Decimal("9999999999999999999999.999999")
            exact = Decimal(t).quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP", context=decimal.Context(prec=400))
            exact = max(-largest, min(largest, exact))
        assert r.e == exact, r.x
