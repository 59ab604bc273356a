"""Column functions for lake paths, timestamps and label clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three folders right above a file name: YYYY/MM/DD.
_DAY_FOLDERS = r"(\d{4}/\d{1,2}/\d{1,2})/[^/]*$"

# Accepted text forms of a timestamp in raw files: date and time with 1 to 6
# fraction digits, date and time, or a bare date (midnight).
_TIMESTAMP_TEXT = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}(T\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def landing_date(path: Column | str) -> Column:
    """Landing date named by the YYYY/MM/DD folders above a file; null if the
    path has no such folders or they name no real date."""
    day = F.regexp_extract(_c(path), _DAY_FOLDERS, 1)
    return F.translate(day, "/", "-").try_cast("date")


def table_from_path(path: Column | str, zone: str) -> Column:
    """Name of the table folder right after ``/<zone>/`` in a lake path."""
    return F.nullif(F.regexp_extract(_c(path), rf"/{zone}/([^/]+)/", 1), F.lit(""))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, the fraction cut off.

    For zone-less timestamps the value does not depend on the session time zone,
    so a difference of two of them is the difference of the floored seconds.
    """
    return F.unix_timestamp(_c(ts))


def floor_time(ts: Column | str, unit: str) -> Column:
    """The time without what is below its ``unit`` (``hour`` or ``minute``).

    The result has no zone either and doesn't depend on the session's, unlike
    that of ``date_trunc``, which moves times that the session's zone skips.
    """
    t = _c(ts)
    minute = F.minute(t) if unit == "minute" else F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute, F.lit(0))


def date_parts(ts: Column | str) -> list[Column]:
    """year, month, day of a timestamp as integers (null for a null time)."""
    t = _c(ts)
    return [
        F.year(t).cast("int").alias("year"),
        F.month(t).cast("int").alias("month"),
        F.dayofmonth(t).cast("int").alias("day"),
    ]


def parse_lake_timestamp(text: Column | str) -> Column:
    """Parse timestamp text in one of the three accepted forms, on a real
    calendar date; anything else (space separator, zone suffix, seven fraction
    digits, Feb 30, empty text) gives null. No zone takes part."""
    t = _c(text)
    return F.when(t.rlike(_TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def _trimmed(text: Column | str) -> Column:
    """The text without white space (tabs and line ends too) at either end."""
    return F.regexp_replace(_c(text), r"^\s+|\s+\z", "")


def normalize_level(level: Column | str) -> Column:
    """Log level trimmed and upper-cased, WARN spelled WARNING, null as UNKNOWN."""
    lv = F.upper(_trimmed(level))
    return F.when(lv.isNull(), F.lit("UNKNOWN")).when(lv == "WARN", F.lit("WARNING")).otherwise(lv)


def normalize_action(action: Column | str) -> Column:
    """Turn action trimmed and lower-cased, null as 'unknown'."""
    return F.coalesce(F.lower(_trimmed(action)), F.lit("unknown"))


def normalize_mode(mode: Column | str) -> Column:
    """Loader mode trimmed and lower-cased."""
    return F.lower(_trimmed(mode))
