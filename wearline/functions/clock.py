"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_time_label(instant: Column) -> Column:
    """Format a timestamp as its UTC time of day, such as '07:05:09', truncating fractional seconds."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day % SECONDS_PER_HOUR / SECONDS_PER_MINUTE),
        second_of_day % SECONDS_PER_MINUTE,
    )
