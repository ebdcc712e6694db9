"""Event-time parsing, business days and slice dates.

Exports carry times as text. A time is readable only when it is written
``year-month-day hour:minute:second`` with a four-digit year, one- or two-digit other
fields, ``-`` between date fields, one space and ``:`` between time fields, nothing
around it, and names a real calendar instant. Anything else (empty text, ``N/A``,
``2024/01/05``, a ``T`` separator, a leading space, 30 February, hour 24) reads as null
and the row stays. Day accuracy accepts the date part alone.

All expressions are built-in Spark functions, so they stay inside whole-stage codegen.
Each Spark expression has a DuckDB twin used by the reference SQL of the tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
DAY_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"

# Canonical text forms written back into cleaned exports.
CANONICAL_SECONDS = "yyyy-MM-dd HH:mm:ss"
CANONICAL_DAY = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(c: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(c, pattern, group).try_cast("int")


def parse_seconds(c: str | Column) -> Column:
    """Text read at second accuracy as ``timestamp_ntz``; null when unreadable."""
    c = _col(c)
    return F.when(c.rlike(SECONDS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_day(c: str | Column) -> Column:
    """Text read at day accuracy as ``date``; null when unreadable."""
    c = _col(c)
    y, m, d = (_field(c, DAY_PATTERN, i) for i in range(1, 4))
    zero = F.lit(0)
    return F.when(
        c.rlike(DAY_PATTERN), F.to_date(F.try_make_timestamp_ntz(y, m, d, zero, zero, zero))
    )


def parse_event_time(c: str | Column, accuracy: str = "seconds") -> Column:
    """Event time at ``accuracy`` ``'seconds'`` or ``'day'`` (midnight), as ``timestamp_ntz``."""
    if accuracy == "day":
        return F.to_timestamp_ntz(F.date_format(parse_day(c), CANONICAL_SECONDS))
    if accuracy != "seconds":
        raise ValueError(f"accuracy must be 'seconds' or 'day', not {accuracy!r}")
    return parse_seconds(c)


def slice_first_day(span: str | Column = "span", period: str | Column = "period") -> Column:
    """First calendar day of a slice: the period itself for a day, the 1st for a month."""
    span, period = _col(span), _col(period)
    text = F.when(span == "month", F.concat(period, F.lit("-01"))).otherwise(period)
    return F.to_date(text, CANONICAL_DAY)


def business_date(
    event_time: str | Column, first_day: Column, day_start_hour: int = 0
) -> Column:
    """Trading day of an event: the date of ``event_time - day_start_hour`` hours.

    A trading day that starts at 06:00 owns 06:00:00 up to 05:59:59 the next morning.
    A row whose time is unreadable is kept under its slice's first day, so jobs that
    replace or expire that day also remove it and reruns do not pile it up.
    """
    t = _col(event_time)
    if day_start_hour:
        t = t - F.expr(f"INTERVAL {int(day_start_hour)} HOURS")
    return F.coalesce(F.to_date(t), first_day)


def at_hour(day: str, hour: int) -> Column:
    """``timestamp_ntz`` literal for ``hour``:00 on ISO date ``day``."""
    return F.lit(f"{day} {hour:02d}:00:00").cast("timestamp_ntz")


# DuckDB twins of the expressions above, for reference SQL in tests.
def sql_parse_seconds(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{SECONDS_PATTERN}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


def sql_parse_day(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{DAY_PATTERN}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_slice_first_day(span: str = "span", period: str = "period") -> str:
    return f"CAST(CASE WHEN {span} = 'month' THEN {period} || '-01' ELSE {period} END AS DATE)"


def sql_business_date(event_time: str, first_day: str, day_start_hour: int = 0) -> str:
    shifted = (
        f"{event_time} - INTERVAL {day_start_hour} HOUR" if day_start_hour else event_time
    )
    return f"coalesce(CAST({shifted} AS DATE), {first_day})"
