"""From a new dataset to both alert reports, with thresholds of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.model import CPU_MEM_RULE, NET_DISK_RULE, AlertRule
from hostpulse.operators import reports as R
from hostpulse.operators.alerts import report_rows
from hostpulse.plans.messages import ingest
from hostpulse.plans.reports import from_first_sample, write_report
from hostpulse.sources import tables
from hostpulse.streaming.landing import read_landed_family


def alert_reports_of(spark: SparkSession, wide: DataFrame, cpu_mem: AlertRule, net_disk: AlertRule, job: str = "dataset_reports") -> DataFrame:
    """Send the rows of a wide export through the topics, land them and write both reports over the landed files, one CSV file each.

    Returns the rows of both reports with ``report`` ('cpu_mem' or 'net_disk')
    and their two values as ``first_value`` and ``second_value``.
    """
    landed = ingest(spark, wide, job)
    cpu, mem, net, disk = (read_landed_family(spark, landed, family) for family in ("cpu", "mem", "net", "disk"))
    frames = {
        "cpu_mem": (from_first_sample(R.cpu_mem_pairs(cpu, mem), lambda p: R.mean_frame(p, cpu_mem, trim_to_first=False, ordered=True)), cpu_mem),
        "net_disk": (R.net_disk_frame(net, disk, net_disk, ordered=True).checkpoint(), net_disk),
    }
    rows = []
    for name, (frame, rule) in frames.items():
        write_report(spark, report_rows(frame, rule), f"{job}_{name}", single_file=True)
        values = [F.col(rule.first).alias("first_value"), F.col(rule.second).alias("second_value")]
        rows.append(frame.select(F.lit(name).alias("report"), "server_id", "window_start", "window_end", *values, "alert"))
    return rows[0].unionByName(rows[1])


def dataset_to_alert_reports(
    spark: SparkSession, data_dir: str, cpu: float = 85, mem: float = 70, net: float = 4000, disk: float = 4000
) -> DataFrame:
    """The whole pipeline on a new dataset: its export through topics and landed files to both reports, by its own thresholds."""
    wide = tables.read_table(spark, data_dir, "sent_metrics")
    return alert_reports_of(spark, wide, CPU_MEM_RULE.with_thresholds(cpu, mem), NET_DISK_RULE.with_thresholds(net, disk))
