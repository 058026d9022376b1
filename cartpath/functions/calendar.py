"""Date and time arithmetic on timezone-naive UTC timestamps (`timestamp_ntz`).

`date_trunc`, `unix_timestamp` and `timestampdiff` convert these values through the session time zone, which
shifts them around daylight saving transitions. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    date_format,
    date_from_unix_date,
    flatten,
    hour,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    transform,
    trunc,
    unix_date,
    when,
)

from cartpath.functions.numbers import ColumnOrName, column

SECONDS_PER_HOUR = 3600


def day_of(time: ColumnOrName) -> Column:
    return to_date(time)


def week_of(time: ColumnOrName) -> Column:
    """Truncate to the start of the week (Monday)."""
    return trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(day_of(time), "month")


def hour_of(time: ColumnOrName) -> Column:
    """Truncate to the start of the hour."""
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def days_covered(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Aggregate the inclusive `start` to `end` ranges into an array of distinct dates, ignoring null ranges."""
    day_range = when(
        column(start).isNotNull(),
        array(unix_date(day_of(start)), unix_date(day_of(end))),
    )
    epoch_days = flatten(
        transform(collect_set(day_range), lambda bounds: sequence(bounds[0], bounds[1]))
    )
    return transform(
        array_distinct(epoch_days), lambda epoch_day: date_from_unix_date(epoch_day)
    )


def weekday_name(day: ColumnOrName) -> Column:
    return date_format(day, "EEEE")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("decimal(18, 6)").cast("double")


def epoch_seconds(time: ColumnOrName) -> Column:
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), time)
