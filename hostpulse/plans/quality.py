"""Typed scans and data-quality checks of the wide export and the landed files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostpulse.functions.parsing import is_decimal_text, parse_clock, parse_double
from hostpulse.model import FAMILIES, MEASURES, WIDE_COLUMNS
from hostpulse.operators.samples import typed_samples
from hostpulse.session import new_work_dir
from hostpulse.sources import tables
from hostpulse.sources.files import read_or_empty, save_counts


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _family_text(spark: SparkSession, data_dir: str, fam) -> DataFrame:
    """A landed family with all five measure columns as text (null where the family lacks one)."""
    raw = tables.landed(spark, data_dir, fam.name)
    return raw.select(
        F.lit(fam.name).alias("family"),
        "ts",
        "server_id",
        *[(F.col(m) if m in fam.measures else F.lit(None).cast("string")).alias(m) for m in MEASURES],
    )


def scan_host_metrics_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide row with its clock time and measures parsed; a bad field only nulls itself."""
    wide = tables.host_metrics(spark, data_dir)
    return wide.select(
        F.col("ts").alias("ts_text"), parse_clock("ts").alias("ts"), "server_id", *[parse_double(m).alias(m) for m in MEASURES]
    )


def scan_landed_families_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the four landed files with declared types; measures a family lacks are null."""
    parts = [
        t.select("family", parse_clock("ts").alias("ts"), "server_id", *[parse_double(m).alias(m) for m in MEASURES])
        for t in (_family_text(spark, data_dir, f) for f in FAMILIES)
    ]
    return _union_all(parts)


def _good_measure(c: Column) -> Column:
    # Decimal text always denotes a finite value; nan, inf and empty are not decimal text.
    return F.coalesce(is_decimal_text(c), F.lit(False))


def _host_metrics_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows with their exact texts, typed values and the first failing check (null when all pass)."""
    wide = tables.host_metrics(spark, data_dir)
    ok_measures = _good_measure(F.col(MEASURES[0]))
    for m in MEASURES[1:]:
        ok_measures = ok_measures & _good_measure(F.col(m))
    reason = (
        F.when(parse_clock("ts").isNull(), F.lit("bad_ts"))
        .when(F.col("server_id").isNull(), F.lit("null_server"))
        .when(~ok_measures, F.lit("bad_measure"))
    )
    typed = [parse_clock("ts").alias("ts_time")] + [parse_double(m).alias(f"{m}_value") for m in MEASURES]
    return wide.select(*WIDE_COLUMNS, *typed, reason.alias("reason"))


def split_by_outcome(checked: DataFrame, target: str, partition_by=("outcome",)) -> dict:
    """Write checked rows once, partitioned into ``outcome=clean`` and ``outcome=quarantine``.

    Passing and failing counts are observed during that single write and
    returned; they are also what a caller reports. Read the result back with
    :func:`read_outcomes`.
    """
    obs = Observation("validation")
    out = checked.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    out = out.observe(obs, F.count_if(F.col("reason").isNull()).alias("passing"), F.count_if(F.col("reason").isNotNull()).alias("failing"))
    out.write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    return dict(obs.get)


def read_outcomes(spark: SparkSession, checked: DataFrame, target: str, partition_by=("outcome",)) -> DataFrame:
    """The rows written by :func:`split_by_outcome`, with ``outcome`` (empty input gives no rows)."""
    fields = [f for f in checked.schema.fields if f.name not in partition_by]
    fields += [T.StructField(p, T.StringType()) for p in partition_by]
    return read_or_empty(spark, target, T.StructType(fields))


def host_metrics_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wide export: typed passing rows to a clean table, failing rows with a reason to a quarantine table.

    Checks, first failing wins: 'bad_ts', 'null_server', 'bad_measure'. One
    write splits the rows by outcome; the result is the quarantine table.
    """
    target = os.path.join(new_work_dir(spark, "host_metrics_validation"), "checked")
    checked = _host_metrics_checked(spark, data_dir)
    counts = split_by_outcome(checked, target)
    save_counts(spark, os.path.join(os.path.dirname(target), "counts"), counts)
    quarantine = read_outcomes(spark, checked, target).where(F.col("outcome") == "quarantine")
    return quarantine.select(*WIDE_COLUMNS, "reason")


def clean_host_metrics(spark: SparkSession, checked_path: str) -> DataFrame:
    """The typed passing rows of a validation written by :func:`host_metrics_quarantine`."""
    clean = spark.read.parquet(checked_path).where(F.col("outcome") == "clean")  # partition pruning
    return clean.select(F.col("ts_time").alias("ts"), "server_id", *[F.col(f"{m}_value").alias(m) for m in MEASURES])


def landed_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed files: typed passing rows per family, failing rows with a reason to a quarantine table.

    Checks, first failing wins: 'header', 'bad_ts', 'null_server',
    'bad_measure'. One write splits the rows by family and outcome; the result
    is the quarantine table.
    """
    parts = []
    for fam in FAMILIES:
        t = _family_text(spark, data_dir, fam)
        header = F.lit(True)
        for c in fam.columns:
            header = header & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
        ok_measures = F.lit(True)
        for m in fam.measures:
            ok_measures = ok_measures & (F.col(m).isNull() | _good_measure(F.col(m)))
        reason = (
            F.when(header, F.lit("header"))
            .when(parse_clock("ts").isNull(), F.lit("bad_ts"))
            .when(F.col("server_id").isNull(), F.lit("null_server"))
            .when(~ok_measures, F.lit("bad_measure"))
        )
        typed = [parse_clock("ts").alias("ts_time")] + [parse_double(m).alias(f"{m}_value") for m in MEASURES]
        parts.append(t.select("family", "ts", "server_id", *MEASURES, *typed, reason.alias("reason")))
    target = os.path.join(new_work_dir(spark, "landed_validation"), "checked")
    checked = _union_all(parts)
    counts = split_by_outcome(checked, target, ("family", "outcome"))
    save_counts(spark, os.path.join(os.path.dirname(target), "counts"), counts)
    quarantine = read_outcomes(spark, checked, target, ("family", "outcome")).where(F.col("outcome") == "quarantine")
    return quarantine.select("family", "ts", "server_id", *MEASURES, "reason")


def duplicate_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample keys (time instant, host) held by more than one kept row, per table.

    ``distinct_rows`` counts distinct complete input rows inside a key; the
    rows are grouped by key and full text so each key's copies are counted
    with partial aggregation before the per-key total.
    """
    sources = [("host_metrics", tables.host_metrics(spark, data_dir), list(WIDE_COLUMNS))]
    sources += [(f"{f.name}_landed", tables.landed(spark, data_dir, f.name), list(f.columns)) for f in FAMILIES]
    parts = []
    for name, raw, cols in sources:
        kept = raw.select(parse_clock("ts").alias("_t"), *cols).where(F.col("_t").isNotNull() & F.col("server_id").isNotNull())
        per_text = kept.groupBy("_t", *cols).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_text.groupBy("_t", "server_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            per_key.where(F.col("rows") > 1).select(
                F.lit(name).alias("table_name"), F.col("_t").alias("ts"), "server_id", F.col("rows").cast("bigint"), "distinct_rows"
            )
        )
    return _union_all(parts)


def repeated_host_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows occurring more than once (all seven texts equal, null matching null), with copies."""
    wide = tables.host_metrics(spark, data_dir)
    return wide.groupBy(*WIDE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def unmatched_family_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and server: kept rows whose key is absent from the partner family.

    Each side is reduced to distinct keys before the anti join, so repeated
    rows do not inflate the join input.
    """
    pairs = [("cpu", "mem"), ("mem", "cpu"), ("net", "disk"), ("disk", "net")]
    parts = []
    for fam, partner in pairs:
        mine = typed_samples(tables.landed(spark, data_dir, fam), [])
        keys = mine.groupBy("server_id", "ts").agg(F.count(F.lit(1)).alias("n"))
        other = typed_samples(tables.landed(spark, data_dir, partner), []).select("server_id", "ts").distinct()
        lonely = keys.join(other, ["server_id", "ts"], "left_anti")
        parts.append(lonely.groupBy("server_id").agg(F.sum("n").cast("bigint").alias("unmatched")).select(
            F.lit(fam).alias("family"), "server_id", "unmatched"
        ))
    return _union_all(parts)


def server_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw host names sharing a normal form (trimmed, lower-cased) with another distinct raw name."""
    wide = tables.host_metrics(spark, data_dir).where(F.col("server_id").isNotNull())
    per_raw = wide.groupBy("server_id").agg(F.count(F.lit(1)).alias("rows"))
    normal = F.lower(F.btrim(F.col("server_id"), F.lit(" \t\n\r\x0b\x0c")))
    per_raw = per_raw.withColumn("normal_id", normal)
    shared = per_raw.groupBy("normal_id").agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") > 1)
    return per_raw.join(shared, "normal_id").select("normal_id", "server_id", "rows")


def clock_text_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clock texts that do not parse, per table, with their number of occurrences."""
    names = ["host_metrics"] + [f"{f.name}_landed" for f in FAMILIES]
    parts = []
    for name in names:
        raw = tables.read_table(spark, data_dir, name).select("ts")
        bad = raw.where(F.col("ts").isNotNull() & parse_clock("ts").isNull())
        parts.append(bad.groupBy(F.col("ts").alias("ts_text")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "ts_text", "rows"
        ))
    return _union_all(parts)


def reassembled_wide_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide samples rebuilt from the four landed families by (time instant, host).

    The families are unioned with their measures in place and aggregated once
    per key (largest value per measure, number of families present): one
    shuffle instead of a chain of outer joins.
    """
    parts = []
    for fam in FAMILIES:
        s = typed_samples(tables.landed(spark, data_dir, fam.name), fam.measures, "double")
        parts.append(
            s.select(
                "ts",
                "server_id",
                F.lit(fam.name).alias("_family"),
                *[(F.col(m) if m in fam.measures else F.lit(None).cast("double")).alias(m) for m in MEASURES],
            )
        )
    u = _union_all(parts)
    present = [F.max(F.when(F.col("_family") == f.name, 1).otherwise(0)) for f in FAMILIES]
    families = present[0]
    for p in present[1:]:
        families = families + p
    return u.groupBy("ts", "server_id").agg(*[F.max(m).alias(m) for m in MEASURES], families.cast("int").alias("families"))
