"""Date and time expressions.

Timestamps are zone-less (``timestamp_ntz``) UTC wall times, so every
function here works on the wall clock and never consults the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text counts as dated when it is an ISO calendar day, alone or
# followed by 'T', a time and an optional zone designator.
ISO_DAY_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of hour boundaries crossed from ``start`` to ``end``.

    24 x (calendar days between the two dates) + hour(end) - hour(start):
    10:59 to 11:01 crosses one boundary.  Negative when ``end`` precedes
    ``start``; NULL when either side is NULL.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * F.lit(24) + F.hour(e).cast("long") - F.hour(s).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def weekday_sunday_zero(ts: Column | str) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6, as a long."""
    return (F.dayofweek(_col(ts)) - 1).cast("long")


def date_key(d: Column | str) -> Column:
    """``YYYYMMDD`` integer surrogate key of a date (NULL stays NULL)."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def iso_day(text: Column | str) -> Column:
    """Lenient ISO-8601 text to a date, taken as written (no zone shift).

    ``2026-01-05``, ``2026-01-05T10:00:00Z`` and ``2026-01-05T23:30:00-08:00``
    all give 2026-01-05.  Impossible days (``2026-02-30``), compact forms
    (``20260105``), free text, empty text and NULL give NULL.
    """
    c = _col(text)
    day_text = F.regexp_extract(c, ISO_DAY_PATTERN, 1)
    return F.when(day_text != "", F.try_to_date(day_text, "yyyy-MM-dd"))


# ISO-8601 date, optional time and optional zone designator, in groups.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|([+-])(\d{2}):?(\d{2}))?)?$"
)


def iso_timestamp_utc(text: Column | str) -> Column:
    """Lenient ISO-8601 text to a ``timestamp_ntz`` holding the UTC wall time.

    ``...Z`` is taken as UTC, an offset such as ``+02:00`` is converted to
    UTC, a date alone is midnight, and zone-less times are taken as UTC.
    Anything else, impossible days included, gives NULL.
    """
    c = _col(text)
    day = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 1)
    hm = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 2)
    sec = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 3)
    frac = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 4)
    sign = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 6)
    off_h = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 7)
    off_m = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 8)
    clock = F.when(hm == "", F.lit("00:00:00")).otherwise(
        F.concat(hm, F.when(sec == "", F.lit(":00")).otherwise(sec), frac)
    )
    wall = F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz")
    valid_day = F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    offset = F.when(
        sign != "",
        (off_h.cast("int") * 60 + off_m.cast("int")) * F.when(sign == "-", -1).otherwise(1),
    ).otherwise(F.lit(0))
    return F.when((day != "") & valid_day, F.timestamp_add("MINUTE", -offset, wall))
