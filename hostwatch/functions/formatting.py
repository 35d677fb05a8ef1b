"""Display text for report values, as Spark expressions (no Python per row).

Numbers are rendered with ``format_number`` and a plain pattern, which rounds the exact binary
value half-to-even, as Python's ``format`` does. A null (or NaN) value renders as ``N/A``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _fixed(x: Column, decimals: int) -> Column:
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern))


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def format_timestamp(ts) -> Column:
    """``05 Mar 2024, 07:08``."""
    ts = _c(ts)
    return F.coalesce(F.date_format(ts, "dd MMM yyyy, HH:mm"), F.lit(NA))


def format_percentage(x, decimals: int = 1) -> Column:
    """Fixed decimals and a percent sign, with no scaling."""
    x = _c(x).cast("double")
    return F.when(_missing(x), F.lit(NA)).otherwise(F.concat(_fixed(x, decimals), F.lit("%")))


def format_large_number(x, decimals: int = 1) -> Column:
    """B, M or K suffix at 1e9, 1e6 and 1e3; below that whole values without decimals."""
    x = _c(x).cast("double")
    a = F.abs(x)
    return (F.when(_missing(x), F.lit(NA))
            .when(a >= 1e9, F.concat(_fixed(x / F.lit(1e9), decimals), F.lit("B")))
            .when(a >= 1e6, F.concat(_fixed(x / F.lit(1e6), decimals), F.lit("M")))
            .when(a >= 1e3, F.concat(_fixed(x / F.lit(1e3), decimals), F.lit("K")))
            .when(x == F.floor(x), F.floor(x).cast("bigint").cast("string"))
            .otherwise(_fixed(x, decimals)))


def format_duration(seconds) -> Column:
    """``1d 2h 3m 4s`` without zero parts; truncated toward zero; ``0s`` for zero; negative ``N/A``."""
    x = _c(seconds).cast("double")
    s = x.cast("bigint")
    days, hours = F.floor(s / 86400), F.floor((s % 86400) / 3600)
    minutes, secs = F.floor((s % 3600) / 60), s % 60
    parts = F.concat_ws(
        " ",
        F.when(days > 0, F.concat(days.cast("string"), F.lit("d"))),
        F.when(hours > 0, F.concat(hours.cast("string"), F.lit("h"))),
        F.when(minutes > 0, F.concat(minutes.cast("string"), F.lit("m"))),
        F.when((secs > 0) | (s == 0), F.concat(secs.cast("string"), F.lit("s"))),
    )
    return F.when(_missing(x) | (s < 0), F.lit(NA)).otherwise(parts)


def format_number(x, decimals: int = 2) -> Column:
    """An integer when within 1e-9 (relative) of one, otherwise fixed decimals."""
    x = _c(x).cast("double")
    r = F.rint(x)
    close = F.abs(x - r) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(r))
    return (F.when(_missing(x), F.lit(NA))
            .when(close, r.cast("bigint").cast("string"))
            .otherwise(_fixed(x, decimals)))


def format_nullable_text(x, fallback: str = NA) -> Column:
    """Text stripped of surrounding whitespace; null or blank gives ``fallback``."""
    t = F.regexp_replace(_c(x).cast("string"), r"^\s+|\s+$", "")
    return F.coalesce(F.nullif(t, F.lit("")), F.lit(fallback))
