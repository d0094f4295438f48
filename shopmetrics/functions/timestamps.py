"""Time parsing and calendar arithmetic as Spark column expressions.

Feeds carry times as "mixed time" text: an ISO local time, a day-first
``dd/MM/yyyy HH:mm`` time, or epoch seconds. All times are UTC; the session
time zone must be UTC (see :func:`shopmetrics.session.prepare_session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of mixed time text. A value is classified by its first characters;
# only a well-formed value of a recognised shape is parsed.
ISO_START = r"^\d{4}-\d{2}-\d{2}"
ISO_FULL = r"^(\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?)(Z|[+-]\d{2}(:?\d{2})?)?$"
DAY_FIRST_START = r"^\d{2}/\d{2}/\d{4}"
EPOCH_FULL = r"^\d+$"

# Epoch seconds must land between 0001-01-01 and 9999-12-31T23:59:59.
_EPOCH_MIN = -62135596800
_EPOCH_MAX = 253402300799


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_mixed_timestamp(col: Column | str) -> Column:
    """Mixed time text to a UTC timestamp; the first matching shape wins.

    Starting ``dddd-dd-dd``: ISO local time, any offset ignored. Starting
    ``dd/dd/dddd``: day/month/year with optional hour:minute; seconds are ignored. All digits: epoch
    seconds. Anything else, including leading spaces, is NULL. A recognised
    shape naming a day or time that does not exist is also NULL here; see
    :func:`is_impossible_timestamp` to tell it apart.
    """
    c = _as_column(col)
    # The local part of a well-formed ISO text; '' (so NULL) when malformed.
    iso = F.regexp_extract(c, ISO_FULL, 1).try_cast("timestamp_ntz").cast("timestamp")
    # Day-first text with or without a time; the strict parser rejects 31/02.
    day_first = F.try_to_timestamp(
        F.regexp_replace(
            F.regexp_replace(c, r"^(\d{2}/\d{2}/\d{4})$", "$1 00:00"), r"^(\S+ \d{1,2}:\d{2}):[0-5]\d(\.\d+)?$", "$1"
        ),
        F.lit("dd/MM/yyyy H:mm"),
    )
    seconds = c.try_cast("bigint")
    epoch = F.when(seconds.between(_EPOCH_MIN, _EPOCH_MAX), F.timestamp_seconds(seconds))
    return F.when(c.rlike(ISO_START), iso).when(c.rlike(DAY_FIRST_START), day_first).when(c.rlike(EPOCH_FULL), epoch)


def is_impossible_timestamp(col: Column | str, parsed: Column | str | None = None) -> Column:
    """TRUE when the text has a recognised mixed-time shape but names no real time.

    ``31/02/2025 10:00`` and ``2025-02-30T08:00:00`` are impossible; ``soon`` is
    merely unrecognised (FALSE). NULL input gives FALSE. Pass the already
    parsed column as ``parsed`` to avoid parsing twice.
    """
    c = _as_column(col)
    p = parse_mixed_timestamp(c) if parsed is None else _as_column(parsed)
    recognised = c.rlike(ISO_START) | c.rlike(DAY_FIRST_START) | c.rlike(EPOCH_FULL)
    return F.coalesce(p.isNull() & recognised, F.lit(False))


def calendar_bucket(ts: Column | str, unit: str = "day") -> Column:
    """A timestamp's UTC date (``day``), Monday (``week``) or first day of month (``month``)."""
    d = F.to_date(_as_column(ts))
    if unit == "day":
        return d
    if unit in ("week", "month"):
        return F.trunc(d, unit)
    raise ValueError(f"unknown calendar unit: {unit}")


def month_offset(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end``: 12 x years + months."""
    s, e = _as_column(start), _as_column(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def minutes_between(start: Column | str, end: Column | str, scale: int = 1) -> Column:
    """Signed minutes from ``start`` to ``end`` rounded half away from zero.

    Computed from whole microseconds in exact decimal arithmetic; NULL when
    either end is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", _as_column(start), _as_column(end))
    minutes = micros.cast("decimal(20,0)") / F.lit(60_000_000).cast("decimal(10,0)")
    return F.round(minutes, scale).cast(f"decimal(18,{scale})")
