"""Every job runs on empty tables and returns no data rows."""

import importlib
import inspect

import pytest

from hostpulse.sources.tables import SCHEMAS

_MODULES = ["hostpulse.plans.reports", "hostpulse.plans.messages", "hostpulse.plans.quality", "hostpulse.plans.rollups",
            "hostpulse.plans.alert_analytics", "hostpulse.plans.dated", "hostpulse.plans.models", "hostpulse.streaming.jobs"]

# Jobs whose result always holds summary rows, with the count of those rows.
_SUMMARY_ROWS = {"topic_message_counts": 1, "stream_topic_counts": 1, "joined_time_bounds": 2, "alert_label_counts": 2,
                 "delivery_reconciliation": 4, "threshold_sweep": 30, "cpu_mem_report_csv_lines": 1, "net_disk_report_csv_lines": 1}


def _jobs():
    out = []
    for m in _MODULES:
        mod = importlib.import_module(m)
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m:
                continue
            sig = inspect.signature(fn).parameters
            params = list(sig)
            extra_required = [p for p in params[2:] if sig[p].default is inspect.Parameter.empty]
            if params[:2] == ["spark", "data_dir"] and not extra_required and not name.endswith("_frame"):
                out.append((name, fn))
    return out


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_job_on_empty_tables(spark, empty_dir, name, job):
    rows = job(spark, empty_dir).collect()
    assert len(rows) == _SUMMARY_ROWS.get(name, 0)
