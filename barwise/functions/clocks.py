"""Clock expressions over epoch-second columns.

Candle and tick epochs are market wall-clock time: reading them needs no zone
shift.  ``utc_to_market`` gives the audit-only alternative reading (the epoch as
a true UTC instant shown in the market zone).  All results are
``timestamp_ntz`` and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise import config

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_clock(seconds: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``seconds``, with no zone shift."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def market_clock_ms(millis: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``millis`` milliseconds, with no zone shift."""
    return F.timestamp_add("MILLISECOND", _col(millis), F.expr(_EPOCH_NTZ))


def utc_to_market(seconds: Column | str, tz: str | Column = config.MARKET_TZ) -> Column:
    """The epoch read as a UTC instant, shown as wall-clock time in ``tz``."""
    zone = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), zone, market_clock(seconds))



def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight of a ``timestamp_ntz``."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def epoch_seconds_of_day(seconds: Column | str) -> Column:
    """Seconds since midnight of the market clock of an epoch, straight from the integer."""
    return F.pmod(_col(seconds), F.lit(86400))


def epoch_date(seconds: Column | str) -> Column:
    """Calendar date of the market clock of an epoch."""
    return F.to_date(market_clock(seconds))


def hhmmss_to_seconds(text: str) -> int:
    """'HH:MM[:SS]' to seconds since midnight."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return h * 3600 + m * 60 + s


def in_window(day_seconds: Column, start: str, end: str) -> Column:
    """True when a seconds-of-day value lies in [start, end], both ends included."""
    return day_seconds.between(hhmmss_to_seconds(start), hhmmss_to_seconds(end))


def timeframe_minutes(timeframe: Column | str, minutes: dict[str, int] | None = None) -> Column:
    """Bar length in minutes of a timeframe code; null for an unknown code."""
    table = minutes or config.TIMEFRAME_MINUTES
    pairs = []
    for name, value in table.items():
        pairs += [F.lit(name), F.lit(value)]
    return F.element_at(F.create_map(*pairs), _col(timeframe))


def strict_timeframe_minutes(timeframe: Column | str, minutes: dict[str, int] | None = None) -> Column:
    """Like ``timeframe_minutes`` but raises at run time for an unknown code."""
    tf = _col(timeframe)
    m = timeframe_minutes(tf, minutes)
    return F.when(m.isNotNull(), m).otherwise(
        F.raise_error(F.concat(F.lit("unknown timeframe: "), F.coalesce(tf, F.lit("null"))))
    ).cast("int")
