"""Time-zone-safe date columns.

Timestamps are instants. Every conversion to a calendar date goes through
``convert_timezone`` into a wall-clock value of a named zone, so results do
not depend on the session time zone of whoever runs the plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "America/New_York"

# Text timestamps accepted from web analytics: 'YYYY-MM-DD HH:MM:SS[.f]' or
# 'YYYY-MM-DDTHH:MM:SS[.f]Z', both UTC.
_SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"


def lit_date(d: _dt.date | str) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def wall_clock(ts: Column | str, tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in zone ``tz``."""
    return F.convert_timezone(None, F.lit(tz), F.col(ts) if isinstance(ts, str) else ts)


def zone_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(wall_clock(ts, tz))


def utc_date(ts: Column | str) -> Column:
    return zone_date(ts, "UTC")


def local_date(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    return zone_date(ts, tz)


def local_month_text(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """'YYYY-MM' of an instant in zone ``tz``."""
    return F.date_format(wall_clock(ts, tz), "yyyy-MM")


def local_month_start(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """First day of the month of an instant in zone ``tz``."""
    return F.trunc(zone_date(ts, tz), "month")


def parse_utc_text(c: Column | str) -> Column:
    """Parse the two accepted UTC text forms into an instant; anything else gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    iso = (
        F.when(c.rlike(_SPACE_FORM), F.concat(F.regexp_replace(c, " ", "T"), F.lit("Z")))
        .when(c.rlike(_ISO_FORM), c)
    )
    return F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))


def whole_months_between(start: Column, end: Column) -> Column:
    """12 * (year difference) + (month difference); days are ignored."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def weekday_monday0(d: Column) -> Column:
    """Weekday number with Monday = 0 ... Sunday = 6."""
    return F.weekday(d)
