"""Calendar expressions for DATE and TIMESTAMP_NTZ columns.

All expressions are independent of the session time zone, so a wall-clock time that falls into
a daylight saving gap in that zone is preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName, to_column

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

MICROS_PER_MINUTE = 60e6
MICROS_PER_DAY = 86_400e6

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_ZONED_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def truncate_to_day(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return to_column(moment).cast("date")


def truncate_to_month(moment: ColumnOrName) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the month label."""
    return F.trunc(truncate_to_day(moment), "month")


def month_label(moment: ColumnOrName) -> Column:
    """Format the month as 'yyyy-MM'."""
    return F.substring_index(truncate_to_day(moment).cast("string"), "-", 2)


def month_name(moment: ColumnOrName) -> Column:
    """Return the English month name."""
    return F.get(F.lit(MONTH_NAMES), F.month(moment) - 1)


def day_name(moment: ColumnOrName) -> Column:
    """Return the English weekday name."""
    return F.get(F.lit(DAY_NAMES), F.weekday(moment))


def is_weekend(moment: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(moment) >= DAY_NAMES.index("Saturday")


def date_key(moment: ColumnOrName) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return F.year(moment) * 10_000 + F.month(moment) * 100 + F.dayofmonth(moment)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole microseconds from start to end as a double; negative if end precedes start."""
    seconds = (to_column(end) - to_column(start)).cast("decimal(18,6)")
    return F.rint(seconds.cast("double") * 1e6)


def epoch() -> Column:
    """Return the Unix epoch as a TIMESTAMP_NTZ."""
    return F.expr("timestamp_ntz'1970-01-01'")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return epoch() + F.unix_micros(timestamp) * F.expr("interval 1 microsecond")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format; return null for malformed or invalid dates."""
    text = to_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc(text: ColumnOrName) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss' plus 'Z', '+HH:mm' or '-HH:mm' into a TIMESTAMP_NTZ in UTC.

    Return null for other formats and for invalid timestamps.
    """
    text = to_column(text)
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    sign = text.substr(20, 1)
    minutes = text.substr(21, 2).try_cast("int") * 60 + text.substr(24, 2).try_cast(
        "int"
    )
    offset_minutes = (
        F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    )
    return F.when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN),
        local_time - F.make_dt_interval(mins=offset_minutes),
    )
