"""The tasks that compute windows stay small as tables grow."""

from pyspark.sql import functions as F

from hostpulse.operators import windows as W


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_window_tasks_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(W, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).select(F.lit("server_1").alias("server_id"), F.timestamp_add("SECOND", F.col("id"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("ts"), F.lit(1).alias("v"))
    assert W.tasks_for(rows) == 100
    windows = W.sliding_aggregate(W.key_summary(rows, maxes=["v"]), maxes=["v"], tasks=W.tasks_for(rows))
    assert "span#" in plan_of(windows) and ", 100), REPARTITION_BY_NUM" in plan_of(windows)
    assert windows.count() == 102
