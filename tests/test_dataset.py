"""The pipeline from an export to both reports, and the files it leaves on the way."""

import glob
import os

from pyspark.sql import functions as F
from hostpulse.plans import dataset, reports
from hostpulse.sources.tables import SCHEMAS


def test_reports_match_those_straight_from_the_export(spark, small_dir):
    found = dataset.dataset_to_alert_reports(spark, small_dir, cpu=50, mem=40, net=900, disk=800)
    rows = {(r.report, r.server_id, r.window_start): (r.first_value, r.second_value) for r in found.collect()}
    direct = {("cpu_mem", r[0], r[1]): (r[3], r[4]) for r in reports.host_metrics_cpu_mem_frame(spark, small_dir, "sent_metrics").collect()}
    direct |= {("net_disk", r[0], r[1]): (r[3], r[4]) for r in reports.host_metrics_net_disk_frame(spark, small_dir, "sent_metrics").collect()}
    assert rows == direct and len(rows) == found.count()
    high = (F.col("first_value") > F.when(F.col("report") == "cpu_mem", 50).otherwise(900)) & F.col("second_value").isNotNull()
    named = F.col("alert").isin("High CPU + Memory stress", "CPU spike suspected", "Network flood + Disk thrash suspected", "Possible DDoS")
    assert found.where(high != named).isEmpty() and not found.where(named).isEmpty()
