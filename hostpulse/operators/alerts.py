"""Alert labels, report formatting and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.clock import format_clock
from hostpulse.model import AlertRule


def classify(rule: AlertRule, first: Column | None = None, second: Column | None = None) -> Column:
    """The rule's label for each row.

    Strict ``>`` on the (already rounded) values; the explicit ``<=`` tests
    make a null on either side fall through to the empty label even when the
    other value breaches.
    """
    a = F.col(rule.first) if first is None else first
    b = F.col(rule.second) if second is None else second
    t1 = F.lit(rule.first_threshold)
    t2 = F.lit(rule.second_threshold)
    return (
        F.when((a > t1) & (b > t2), F.lit(rule.both_label))
        .when((a > t1) & (b <= t2), F.lit(rule.first_label))
        .when((a <= t1) & (b > t2), F.lit(rule.second_label))
        .otherwise(F.lit(""))
    )


def label_windows(windows: DataFrame, rule: AlertRule, column: str = "alert") -> DataFrame:
    """Add the rule's label as ``column``."""
    return windows.withColumn(column, classify(rule))


def report_rows(frame: DataFrame, rule: AlertRule) -> DataFrame:
    """Report columns with clock-text bounds: server_id, window_start, window_end, two values, alert.

    ``frame`` keeps real ``timestamp_ntz`` bounds; the text form is made last
    so that ordering and consecutive-window logic can use real times.
    """
    return frame.select(
        "server_id",
        format_clock("window_start").alias("window_start"),
        format_clock("window_end").alias("window_end"),
        rule.first,
        rule.second,
        "alert",
    )


def sorted_report(frame: DataFrame, rule: AlertRule) -> DataFrame:
    """The report sorted by server_id as text, then by the real window start.

    The global sort is one range-partitioned exchange; rows are formatted after
    it, so the order survives the projection.
    """
    return report_rows(frame.orderBy("server_id", "window_start"), rule)


def preview(frame: DataFrame, rule: AlertRule, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the sorted report with their 1-based ``position``.

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``n`` rows
    and only those reach the final merge.
    """
    top = frame.orderBy("server_id", "window_start").limit(n)
    from pyspark.sql import Window

    pos = F.row_number().over(Window.orderBy("server_id", "window_start")).cast("int")
    return top.select(
        pos.alias("position"),
        "server_id",
        format_clock("window_start").alias("window_start"),
        format_clock("window_end").alias("window_end"),
        rule.first,
        rule.second,
        "alert",
    )
