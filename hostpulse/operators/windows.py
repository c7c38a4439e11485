"""Pairing of metric families by sample key, and sliding-window aggregation.

The reports join two families on the exact sample key ``(server_id, ts)``
and every matching pair counts, so a key with ``m`` rows on one side and ``n``
on the other contributes ``m * n`` pairs. Materialising those pairs would let
one repeated key blow up quadratically. Instead the rows of both families go
through one aggregation by key, combined within each task before the shuffle,
and each side's sums are weighted by the other side's row count. The result
equals the aggregate over all pairs; no join is needed, and what is shuffled
does not depend on how often a key repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.model import DEFAULT_WINDOW, SlidingWindow

KEY = ["server_id", "ts"]

# Windows of one server that start within a span of time and are computed by the same task.
WINDOWS_PER_SPAN = 60

# Sample rows whose windows one task computes, which bounds its memory however large the table is.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """Tasks among which to spread the windows of a stored ``table``; its rows are counted from the file footers."""
    return max(table.sparkSession.sparkContext.defaultParallelism, ceil(table.count() / ROWS_PER_TASK))


def _summaries(sums: Sequence[str], maxes: Sequence[str]) -> list[Column]:
    """``<m>_sum``/``<m>_cnt`` for ``sums`` and ``<m>_max`` for ``maxes``."""
    aggs = [c for m in sums for c in (F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_cnt"))]
    return aggs + [F.max(m).alias(f"{m}_max") for m in maxes]


def key_summary(samples: DataFrame, sums: Sequence[str] = (), maxes: Sequence[str] = ()) -> DataFrame:
    """One row per sample key: ``rows``, ``<m>_sum``/``<m>_cnt`` for ``sums`` and ``<m>_max`` for ``maxes``."""
    return samples.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), *_summaries(sums, maxes))


def _weighted(sums: Sequence[str], times: str) -> list[Column]:
    return [(F.col(f"{m}_{part}") * F.col(times)).alias(f"{m}_{part}") for m in sums for part in ("sum", "cnt")]


def pair_summary(
    left: DataFrame,
    right: DataFrame,
    left_sums: Sequence[str] = (),
    right_sums: Sequence[str] = (),
    left_maxes: Sequence[str] = (),
    right_maxes: Sequence[str] = (),
) -> DataFrame:
    """Inner join of two families' samples on the key, expressed per key as aggregates over all pairs.

    ``left`` and ``right`` share no measure. Output: ``server_id, ts, pairs``
    and, for every measure, its pair-weighted ``_sum``/``_cnt`` or its ``_max``.
    """
    of_left, of_right = [*left_sums, *left_maxes], [*right_sums, *right_maxes]
    both = left.select(*KEY, F.lit(True).alias("is_left"), *of_left).unionByName(
        right.select(*KEY, F.lit(False).alias("is_left"), *of_right), allowMissingColumns=True
    )
    rows = [F.count_if("is_left").alias("left_rows"), F.count_if(~F.col("is_left")).alias("right_rows")]
    keyed = both.groupBy(*KEY).agg(*rows, *_summaries([*left_sums, *right_sums], [*left_maxes, *right_maxes]))
    return keyed.where("left_rows > 0 AND right_rows > 0").select(
        *KEY,
        (F.col("left_rows") * F.col("right_rows")).alias("pairs"),
        *_weighted(left_sums, "right_rows"),
        *_weighted(right_sums, "left_rows"),
        *[f"{m}_max" for m in (*left_maxes, *right_maxes)],
    )


def self_pair_summary(samples: DataFrame, sums: Sequence[str] = (), maxes: Sequence[str] = ()) -> DataFrame:
    """Pairs of a wide table rejoined with itself on the key: ``k`` rows give ``k * k`` pairs.

    Each measure of a row pairs with the ``k`` rows of the key, so sums and
    counts are weighted by ``k``; maxima are unchanged.
    """
    s = key_summary(samples, sums, maxes)
    return s.select(*KEY, (F.col("rows") * F.col("rows")).alias("pairs"), *_weighted(sums, "rows"), *[f"{m}_max" for m in maxes])


def _multiple_below(seconds: Column, step: int) -> Column:
    return seconds - F.pmod(seconds, F.lit(step))


def _seconds_to_ntz(seconds: Column) -> Column:
    """Seconds since 1970 as a ``timestamp_ntz``, whatever the session's time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def sliding_aggregate(
    keyed: DataFrame,
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    window: SlidingWindow = DEFAULT_WINDOW,
    time_col: str = "ts",
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate per server and sliding window.

    ``keyed`` holds ``server_id``, the time column and ``<m>_sum``/``<m>_cnt``
    or ``<m>_max`` columns (from a key or pair summary). Output: ``server_id,
    window_start, window_end`` and the combined measure columns.

    Rows are first combined into panes, the stretches of time between two
    window bounds, and only panes are copied to the windows that hold them.
    Both steps run where one shuffle by server and span of WINDOWS_PER_SPAN
    windows puts the rows: each once, and again for the span before if its last
    windows reach them. So a busy server is spread over as many tasks as it has
    spans. ``tasks`` (see :func:`tasks_for`) sets their number, which otherwise
    follows the session's shuffle partitions.
    """
    size, slide = window.size_seconds, window.slide_seconds
    overlapping = ceil(size / slide)
    span = slide * max(WINDOWS_PER_SPAN, overlapping)
    measures = [*[(f"{m}_{part}", F.sum) for m in sums for part in ("sum", "cnt")], *[(f"{m}_max", F.max) for m in maxes]]
    combined = [combine(name).alias(name) for name, combine in measures]

    pane = _multiple_below(F.unix_timestamp(time_col), gcd(size, slide))
    rows = keyed.select("server_id", pane.alias("pane"), *[name for name, _ in measures])
    own = _multiple_below(F.col("pane"), span)
    spans = F.when(F.col("pane") - own < size, F.array(own, own - span)).otherwise(F.array(own))
    spread = ["server_id", "span"] if tasks is None else [tasks, "server_id", "span"]
    rows = rows.withColumn("span", F.explode(spans)).repartition(*spread)

    panes = rows.groupBy("server_id", "span", "pane").agg(*combined)
    latest = _multiple_below(F.col("pane"), slide)
    starts = panes.withColumn("start", F.explode(F.array(*[latest - i * slide for i in range(overlapping)])))
    held = starts.where((F.col("start") >= F.col("span")) & (F.col("start") < F.col("span") + span) & (F.col("pane") < F.col("start") + size))
    return held.groupBy("server_id", "span", "start").agg(*combined).select(
        "server_id",
        _seconds_to_ntz(F.col("start")).alias("window_start"),
        _seconds_to_ntz(F.col("start") + size).alias("window_end"),
        *[name for name, _ in measures],
    )


def assign_windows(samples: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, time_col: str = "ts") -> DataFrame:
    """Every sample once per window that holds it, with ``window_start`` and ``window_end``."""
    w = F.window(time_col, window.size, window.slide)
    return samples.select("*", w.alias("_w")).select(
        *samples.columns, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    )


def trim_before_first(windows: DataFrame, keyed: DataFrame, time_col: str = "ts") -> DataFrame:
    """Keep windows starting at or after the earliest time of ``keyed``.

    The minimum is a scalar subquery inside the same plan, so building the
    report runs no job. Column pruning narrows the subquery to a keys-only
    pass (time and server of both sides).
    """
    first = keyed.select(F.min(time_col)).scalar()
    return windows.where(F.col("window_start") >= first)


def reaching_clock(keyed: DataFrame, cutoff: str, window: SlidingWindow = DEFAULT_WINDOW, time_col: str = "ts") -> DataFrame:
    """The rows of ``keyed`` that windows kept by :func:`trim_before_clock` can hold, those after midnight included."""
    clock = F.pmod(F.unix_timestamp(time_col), F.lit(86_400))
    hours, minutes, seconds = map(int, cutoff.split(":"))
    return keyed.where((clock >= hours * 3600 + minutes * 60 + seconds) | (clock < window.size_seconds))


def trim_before_clock(windows: DataFrame, cutoff: str) -> DataFrame:
    """Keep windows whose start, as ``HH:MM:SS`` text, is at or after ``cutoff``."""
    return windows.where(F.date_format("window_start", "HH:mm:ss") >= F.lit(cutoff))
