"""ISO 8601 capture times to UTC instants, entirely in the JVM.

Accepted text is ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``hh:mm``, optional ``:ss`` with an optional fraction (cut to microseconds), and
then optionally ``Z`` or an offset ``+hh:mm`` / ``-hh:mm``; or the compact
``YYYYMMDDThhmmss``. Text without an offset is UTC, and an offset is applied
before the date is taken. Anything else is invalid (null), including forms
Spark's own cast accepts such as a bare year, one-digit months or a bare time.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended form: date, optional time with optional seconds and fraction, and an
# optional zone designator. Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute,
# 6 second, 7 fraction, 8 zone.
EXTENDED_ISO = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)
# Compact basic form written by older firmware.
COMPACT_ISO = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _digits(text: Column, start, length) -> Column:
    return text.substr(start, length).try_cast("int")


def _shape(text: Column) -> dict[str, Column]:
    """Which form the text has: compact, extended, and its length."""
    return {
        "compact": F.regexp_like(text, F.lit(COMPACT_ISO)),
        "extended": F.regexp_like(text, F.lit(EXTENDED_ISO)),
        "n": F.length(text),
    }


def _layout(text: Column, compact: Column, extended: Column, n: Column) -> dict[str, Column]:
    """Where the optional parts of an extended text are."""
    has_time = extended & (n > 10)
    has_offset = has_time & (n >= 22) & text.substr(n - 5, F.lit(1)).isin("+", "-") & (
        text.substr(n - 2, F.lit(1)) == ":"
    )
    return {
        "has_time": has_time,
        "has_seconds": has_time & (n >= 19) & (text.substr(17, 1) == ":"),
        "has_z": has_time & text.endswith("Z"),
        "has_offset": has_offset,
    }


def _instant(text: Column, p: dict[str, Column]) -> Column:
    """Assemble the UTC instant once the shape and layout are known."""
    compact, n = p["compact"], p["n"]
    has_time, has_seconds, has_offset = p["has_time"], p["has_seconds"], p["has_offset"]
    zone_len = F.when(p["has_z"], 1).when(has_offset, 6).otherwise(0)
    frac_len = F.when(has_seconds, n - zone_len - 20).otherwise(0)
    fraction = F.when(frac_len > 0, text.substr(F.lit(21), frac_len)).otherwise(F.lit(""))
    year = _digits(text, 1, 4)
    month = F.when(compact, _digits(text, 5, 2)).otherwise(_digits(text, 6, 2))
    day = F.when(compact, _digits(text, 7, 2)).otherwise(_digits(text, 9, 2))
    hour = F.when(compact, _digits(text, 10, 2)).when(has_time, _digits(text, 12, 2)).otherwise(0)
    minute = F.when(compact, _digits(text, 12, 2)).when(has_time, _digits(text, 15, 2)).otherwise(0)
    second = F.when(compact, _digits(text, 14, 2)).when(has_seconds, _digits(text, 18, 2)).otherwise(0)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("long")
    off_hours = text.substr(n - 4, F.lit(2)).try_cast("int")
    off_minutes = text.substr(n - 1, F.lit(2)).try_cast("int")
    sign = F.when(text.substr(n - 5, F.lit(1)) == "-", -1).otherwise(1)
    offset_minutes = F.when(has_offset, sign * (off_hours * 60 + off_minutes)).otherwise(0)
    zone_ok = ~has_offset | ((off_hours <= 23) & (off_minutes <= 59))
    wall = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    instant = F.timestamp_micros(F.unix_micros(wall) + micros - offset_minutes.cast("long") * 60_000_000)
    valid = (compact | p["extended"]) & (year >= 1) & (second <= 59) & zone_ok & wall.isNotNull()
    return F.when(valid, instant)


def parse_iso_utc(text: Column) -> Column:
    """The UTC instant of ISO 8601 text, or null when the text is not valid.

    One regular expression checks the shape; after that every part sits at a
    known position, so the parts are cut out with ``substr``. For a column of
    a DataFrame prefer ``with_iso_utc``, which evaluates each check once.
    """
    p = _shape(text)
    p.update(_layout(text, p["compact"], p["extended"], p["n"]))
    return _instant(text, p)


def with_iso_utc(df, text_col: str, out_col: str):
    """Add ``out_col``, the UTC instant of the ISO text in ``text_col`` (null if invalid).

    The shape and layout checks become helper columns of their own
    projections, so each is evaluated once per row and the expression the
    optimizer works on stays small.
    """
    shape, layout, instant, helpers = _staged_columns(text_col)
    staged = df.select("*", *shape).select("*", *layout)
    return staged.withColumn(out_col, instant).drop(*helpers)


_STAGED: dict = {}


def _staged_columns(text_col: str):
    """The staged expressions for one text column, built once per Spark context.

    Building a column expression costs a call into the JVM per node, so the
    unresolved expressions are kept and reused by every DataFrame.
    """
    from pyspark import SparkContext

    key = (text_col, id(SparkContext._active_spark_context))
    if key not in _STAGED:
        text = F.col(text_col)
        shape = _shape(text)
        p = {k: F.col(f"_iso_{k}") for k in shape}
        layout = _layout(text, p["compact"], p["extended"], p["n"])
        p.update({k: F.col(f"_iso_{k}") for k in layout})
        _STAGED[key] = (
            [e.alias(f"_iso_{k}") for k, e in shape.items()],
            [e.alias(f"_iso_{k}") for k, e in layout.items()],
            _instant(text, p),
            [f"_iso_{k}" for k in p],
        )
    return _STAGED[key]


def _whole_units(ts: Column, micros: int) -> Column:
    """Full units since the epoch, rounded down.

    The remainder goes before the division, so the quotient is exact although
    Spark divides in floating point.
    """
    total = F.unix_micros(ts)
    return ((total - F.pmod(total, F.lit(micros))) / F.lit(micros)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(_whole_units(ts, _MICROS_PER_DAY).try_cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0..23) of an instant."""
    return F.pmod(_whole_units(ts, _MICROS_PER_HOUR), F.lit(24)).try_cast("int")


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


# The same rule for code that already runs per packet inside a task (the
# sidecar decoder), so typing a packet needs no second pass over the rows.
_PY_EXTENDED = re.compile(EXTENDED_ISO[1:-2], re.ASCII)
_PY_COMPACT = re.compile(COMPACT_ISO[1:-2], re.ASCII)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def iso_to_utc_micros(text: str) -> int | None:
    """Microseconds since the epoch (UTC) of ISO 8601 text, or None if invalid."""
    m = _PY_COMPACT.fullmatch(text)
    if m is not None:
        year, month, day, hour, minute, second = (int(g) for g in m.groups())
        fraction, zone = "", ""
    else:
        m = _PY_EXTENDED.fullmatch(text)
        if m is None:
            return None
        year, month, day = int(m.group(1)), int(m.group(2)), int(m.group(3))
        hour = int(m.group(4) or 0)
        minute = int(m.group(5) or 0)
        second = int(m.group(6) or 0)
        fraction = m.group(7) or ""
        zone = m.group(8) or ""
    if year < 1 or second > 59:
        return None
    offset = 0
    if zone and zone != "Z":
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 23 or zm > 59:
            return None
        offset = (zh * 60 + zm) * (-1 if zone[0] == "-" else 1)
    try:
        wall = datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)
    except ValueError:
        return None
    micros = int(fraction[:6].ljust(6, "0"))
    delta = wall - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + micros - offset * 60_000_000
