"""The retry filter looks for the payloads it has to follow only once a batch."""

import datetime as dt

from hostpulse.streaming import jobs


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_retries_are_followed_from_stored_rows(spark, tmp_path, monkeypatch):
    # Made-up deliveries of one payload, eight minutes apart.
    times = [dt.datetime(2026, 5, 14, 17, m, tzinfo=dt.timezone.utc) for m in (0, 8, 16, 24)]
    rows = [("topic-cpu", 0, i, t, None, bytearray(b"{}")) for i, t in enumerate(times)]
    batch = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp, msg_key binary, msg_value binary")
    followed, follow = [], jobs.spaced_first_rows
    monkeypatch.setattr(jobs, "spaced_first_rows", lambda frame, *rest: (followed.append(plan_of(frame)), follow(frame, *rest))[1])
    job = jobs.RetryFilter(str(tmp_path), 600_000_000)
    job.process(batch, 0)
    assert sorted(r.kafka_offset for r in job.result(spark).collect()) == [0, 2]
    assert len(followed) == 1 and "Join" not in followed[0]
