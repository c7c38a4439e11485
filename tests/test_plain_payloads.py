"""Plain payloads are read without the JSON parser, with the parser's results."""

from pyspark.sql import functions as F

from hostpulse.functions.messages import decode_messages, is_plain_payload
from hostpulse.plans.messages import split_families, typed_wide

# Payloads made up for the test, each with whether it is plain and what it decodes to.
PAYLOADS = [
    (b'{"ts":"17:00:00","server_id":"server_1","cpu_pct":40.7}', True, ("ok", "17:00:00", "server_1", 40.7)),
    (b' { "ts" : " 5", "server_id": "", "cpu_pct": null } ', True, ("ok", " 5", "", None)),
    (b'{"server_id":"server_1","ts":"17:00:00","cpu_pct":40.7}', False, ("ok", "17:00:00", "server_1", 40.7)),
    (b'{"ts":"17:00:00","server_id":"a\\"b","cpu_pct":-0.5}', False, ("ok", "17:00:00", 'a"b', -0.5)),
    (b'{"ts":"17:00:00","server_id":"server_1","cpu_pct":87.34999999999999}', False, ("ok", "17:00:00", "server_1", 87.34999999999999)),
    (b'{"ts":"17:00:00","server_id":"server_1","cpu_pct":40.7}}', False, ("not_json", None, None, None)),
    (b'{"ts":"17:00:00","server_id":"server_1","cpu_pct":040}', False, ("not_json", None, None, None)),
    (b'{"ts":"17:00:00","server_id":"\xff","cpu_pct":40.7}', False, ("not_json", None, None, None)),
    (b'{"ts":"17:00:00","server_id":"server_1","mem_pct":40.7}', False, ("missing_key", None, None, None)),
]


def test_plain_payloads_decode_like_others(spark):
    log = spark.createDataFrame([(i, "topic-cpu", bytearray(p)) for i, (p, _, _) in enumerate(PAYLOADS)], "i int, topic string, msg_value binary")
    plain = log.select("i", is_plain_payload(F.col("topic"), F.col("msg_value").cast("string")).alias("plain")).orderBy("i").collect()
    assert [r.plain for r in plain] == [p for _, p, _ in PAYLOADS]
    decoded = decode_messages(log).orderBy("i").collect()
    assert [(r.status, r.ts, r.server_id, r.cpu_pct) for r in decoded] == [d for _, _, d in PAYLOADS]


def test_published_messages_are_plain(spark):
    wide = spark.createDataFrame([("17:00:00", "server_1", "1.5", "2", "3.25", "oops", "12345.67")], "ts string, server_id string, cpu_pct string, mem_pct string, net_in string, net_out string, disk_io string")
    sent = split_families(typed_wide(wide))
    assert sent.where(~is_plain_payload(F.col("topic"), F.col("msg_value").cast("string"))).isEmpty()
