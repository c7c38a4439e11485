"""Physical-plan properties of the batch jobs: JVM-only expressions, no pair explosion, pruned scans."""

import pytest

from hostpulse.plans import alert_analytics, messages, quality, reports, rollups


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    reports.cpu_mem_report,
    reports.net_disk_report,
    reports.host_metrics_cpu_mem_frame,
    reports.host_metrics_net_disk_frame,
    reports.cpu_mem_report_csv_lines,
    messages.decode_topic_messages,
    messages.delivery_reconciliation,
    quality.duplicate_sample_keys,
    rollups.minute_rollup,
    rollups.sample_gaps,
    alert_analytics.threshold_sweep,
    alert_analytics.alert_episodes,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_network_report_scan_skips_net_out(spark, small_dir):
    plan = _plan(reports.net_disk_report(spark, small_dir))
    scans = [line for line in plan.splitlines() if "net_landed" in line]
    assert scans and all("net_out" not in line for line in scans)


def test_building_a_report_runs_no_job(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    reports.cpu_mem_report(spark, small_dir)
    reports.net_disk_report(spark, small_dir)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_split_families_is_one_scan_without_shuffle(spark, small_dir):
    plan = _plan(messages.metric_messages(spark, small_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_report_needs_no_join_and_expands_panes_only(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.net_disk_frame(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange pairs the families by key, one brings each server's spans together; panes and windows need none.
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan and "Expand" not in plan


def test_stored_frame_has_the_rows_of_the_lazy_one(spark, small_dir):
    stored = reports.stored_cpu_mem_frame(spark, small_dir)
    plan = _plan(stored)
    assert "cpu_landed" not in plan and "mem_landed" not in plan
    lazy = reports.cpu_mem_frame(spark, small_dir)
    assert stored.exceptAll(lazy).isEmpty() and lazy.exceptAll(stored).isEmpty() and not stored.isEmpty()
