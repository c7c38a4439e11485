"""Column expressions that turn the text of telemetry files into typed values.

Every function here is a built-in Spark expression (no Python UDF), so parsing
stays inside whole-stage code generation and scales with the scan.

Conventions shared by all readers:

* Clock text is ``HH:MM:SS`` with an optional fraction of one to six digits,
  hours 00-23, minutes and seconds 00-59, surrounded by optional white space.
  It becomes that time on 1970-01-01 as ``timestamp_ntz``; anything else is null.
* Full time text is a date ``YYYY-MM-DD``, one space or ``T``, and clock text. It
  becomes that ``timestamp_ntz`` when date and time exist, else null.
* A measure is decimal text (optional sign, digits with an optional fraction,
  optional exponent), surrounded by optional white space. ``nan``, ``inf``,
  empty and any other text are null, as is a value that is not finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostpulse.model import ANCHOR_DATE

# White space removed around clock and measure text.
_WHITESPACE = " \t\n\r\x0b\x0c"

CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$"
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]" + CLOCK_PATTERN[1:]
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact decimal type for measures: six places, up to 22 integer digits.
MEASURE_DECIMAL = "decimal(28,6)"
_LARGEST_MEASURE = "9999999999999999999999.999999"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def is_clock_text(c: Column | str) -> Column:
    """True when the trimmed text is a valid clock time (null for null input)."""
    return trimmed(c).rlike(CLOCK_PATTERN)


def parse_clock(c: Column | str) -> Column:
    """Clock text as ``timestamp_ntz`` on 1970-01-01, null when it does not parse."""
    t = trimmed(c)
    return F.when(
        t.rlike(CLOCK_PATTERN),
        F.concat(F.lit(ANCHOR_DATE + " "), t).try_cast("timestamp_ntz"),
    )


def parse_timestamp(c: Column | str) -> Column:
    """Full time text as ``timestamp_ntz``, null when it does not parse or names no real date."""
    t = trimmed(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def clock_micros(c: Column | str) -> Column:
    """Microseconds since midnight of valid clock text, null otherwise (a ``bigint``)."""
    t = trimmed(c)
    secs = (
        F.substring(t, 1, 2).cast("bigint") * 3600
        + F.substring(t, 4, 2).cast("bigint") * 60
    ) * 1_000_000
    frac = F.rpad(F.regexp_extract(t, r"\.([0-9]{1,6})$", 1), 6, "0").cast("bigint")
    micros = secs + F.substring(t, 7, 2).cast("bigint") * 1_000_000 + frac
    return F.when(t.rlike(CLOCK_PATTERN), micros)


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is decimal text (null for null input)."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def _finite(d: Column) -> Column:
    # NaN counts as greater than infinity.
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def parse_double(c: Column | str) -> Column:
    """Decimal text as the nearest ``double``; null when not decimal text or not finite."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), _finite(t.try_cast("double")))


def parse_float32(c: Column | str) -> Column:
    """Decimal text as the nearest 32-bit ``float``; null when not decimal text or not finite."""
    t = trimmed(c)
    f = t.try_cast("float")
    return F.when(t.rlike(DECIMAL_PATTERN), F.when(~F.isnan(f) & (F.abs(f) != F.lit(float("inf")).cast("float")), f))


def parse_decimal(c: Column | str) -> Column:
    """Decimal text at its exact value rounded half-up to six places, as ``decimal(28,6)``.

    A value beyond the type's range becomes its largest or smallest value, so
    that an extreme reading still shows in means and peaks.
    """
    t = trimmed(c)
    largest = F.lit(_LARGEST_MEASURE).cast(MEASURE_DECIMAL)
    bound = F.when(t.startswith("-"), -largest).otherwise(largest).cast(MEASURE_DECIMAL)
    return F.when(t.rlike(DECIMAL_PATTERN), F.coalesce(t.try_cast(MEASURE_DECIMAL), bound))


def finite_or_null(c: Column | str) -> Column:
    """A double with NaN and infinities replaced by null."""
    return _finite(_col(c))
