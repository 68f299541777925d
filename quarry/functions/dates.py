"""Lenient date and time parsing plus calendar fields, as native column expressions.

Raw exports carry times as text in several shapes. Parsing never fails a job:
text that does not name a real date or time becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or T, HH:mm:ss and a fraction of up to 9 digits.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
# M/d/yyyy H:mm with unpadded month, day and hour and two-digit minutes.
UNPADDED_US_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(c) -> Column:
    """ISO-like text to ``timestamp_ntz``; fractions beyond microseconds are truncated.

    Only the ISO shapes above are accepted, so partial forms that Spark's cast would take
    (``2024``, ``2024-1-5``) and impossible dates give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def lenient_date(c) -> Column:
    """``yyyy-MM-dd`` or ``MM/dd/yyyy`` text naming a real date to ``date``; anything else NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))
    )


def unpadded_us_timestamp(c) -> Column:
    """``M/d/yyyy H:mm`` text (one or two digits for month, day and hour) to ``timestamp_ntz``."""
    c = _col(c)
    parts = F.split(c, r"[/ :]")
    return F.when(
        c.rlike(UNPADDED_US_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            parts.getItem(2).cast("int"),
            parts.getItem(0).cast("int"),
            parts.getItem(1).cast("int"),
            parts.getItem(3).cast("int"),
            parts.getItem(4).cast("int"),
            F.lit(0),
        ),
    )


def weekday_monday0(ts) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(ts))


def quarter_label(ts) -> Column:
    """Quarter as text such as ``2019Q4``."""
    ts = _col(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def calendar_fields(ts) -> dict[str, Column]:
    """Date, hour, month, weekday (Monday 0), quarter, weekend and daytime (7 <= hour < 19) flags."""
    ts = _col(ts)
    hour = F.hour(ts)
    wd = weekday_monday0(ts)
    return {
        "event_date": F.to_date(ts),
        "hour": hour,
        "month": F.month(ts),
        "weekday": wd,
        "quarter": F.quarter(ts),
        "is_weekend": wd >= 5,
        "is_daytime": (hour >= 7) & (hour < 19),
    }
