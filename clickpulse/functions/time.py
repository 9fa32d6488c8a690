"""Event-time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole seconds since the epoch at 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range
# of years 1 to 9999 that a feed timestamp may take.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# The access log's time token: dd/MM/yyyy:HH:mm:ss or dd/MM/yy:HH:mm:ss, every field but the
# year two digits, hours 00-23, minutes and seconds 00-59.
LOG_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2}):([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def seconds_to_timestamp(seconds: Column) -> Column:
    """TIMESTAMP from whole epoch seconds within years 1 to 9999, else null.

    Out-of-range seconds become a null argument rather than a guarded call: Spark may evaluate
    a shared subexpression before the guard, and the conversion of a huge value would overflow.
    """
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.timestamp_seconds(F.when(in_range, seconds))


def parse_log_time(token: Column) -> Column:
    """TIMESTAMP from a log time token read as UTC; null unless it is a real date and time.

    One pattern match checks the shape; the fields then sit at fixed offsets (the year is two
    or four digits long, and two digits mean 20yy). ``try_make_timestamp`` rejects impossible
    dates (month 13, 31 November, 29 February of a common year). Every step yields null rather
    than failing, since Spark may evaluate them before the pattern check.
    """
    year_len = F.length(token) - 15

    def number(start: Column, length: Column) -> Column:
        return token.substr(start, length).try_cast("int")

    two = F.lit(2)
    year = number(F.lit(7), year_len) + F.when(year_len == 2, 2000).otherwise(0)
    year = F.when(year >= 1, year)
    stamp = F.try_make_timestamp(year, number(F.lit(4), two), number(F.lit(1), two),
                                 number(year_len + 8, two), number(year_len + 11, two),
                                 number(year_len + 14, two), F.lit("UTC"))
    return F.when(token.rlike(LOG_TIME_PATTERN), stamp)


def utc_text(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    days = F.floor(seconds / 86400)
    in_day = seconds - days * 86400
    date = F.date_from_unix_date(days.cast("int"))
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(date), F.month(date),
                           F.dayofmonth(date), F.floor(in_day / 3600), F.floor(in_day / 60) % 60,
                           in_day % 60)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
