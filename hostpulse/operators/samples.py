"""Typed samples: parse the text columns of a family or wide table.

A *samples* DataFrame has ``ts`` (``timestamp_ntz``, on 1970-01-01 for clock text),
``server_id`` (exact text) and measure columns typed by a ``precision`` mode:

* ``"decimal"``  exact value rounded half-up to six places (``decimal(28,6)``),
  used for exact means and report values;
* ``"double"``   the nearest double;
* ``"float32"``  the nearest 32-bit float, as older reports computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.parsing import parse_clock, parse_decimal, parse_double, parse_float32

_PARSERS = {"decimal": parse_decimal, "double": parse_double, "float32": parse_float32}


def measure_parser(precision: str):
    """The text-to-measure parser for a precision mode."""
    try:
        return _PARSERS[precision]
    except KeyError:
        raise ValueError(f"unknown precision {precision!r}; use one of {sorted(_PARSERS)}") from None


def typed_samples(
    raw: DataFrame,
    measures: Iterable[str],
    precision: str = "decimal",
    keep_keyless: bool = False,
    parse_time: Callable[[str], Column] = parse_clock,
) -> DataFrame:
    """Parse ``ts`` and the given measures of a text table.

    ``parse_time`` reads ``ts``: clock text, or full timestamps with
    :func:`~hostpulse.functions.parsing.parse_timestamp`. Rows whose time does not parse or whose ``server_id`` is null are dropped
    unless ``keep_keyless`` is set. Only the needed columns are selected, so the
    scan reads no others.
    """
    parse = measure_parser(precision)
    cols: list[Column] = [parse_time("ts").alias("ts"), F.col("server_id")]
    cols += [parse(F.col(m)).alias(m) for m in measures]
    out = raw.select(*cols)
    if not keep_keyless:
        out = out.where(F.col("ts").isNotNull() & F.col("server_id").isNotNull())
    return out
