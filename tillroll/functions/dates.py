"""Date and time expressions for local (`timestamp_ntz`) timestamps.

Source timestamps have no time zone. Spark's `date_trunc`, `date_format` and `timestampdiff` would first
convert them to the session time zone, which shifts values that fall in a daylight-saving gap, so these
expressions use date and interval arithmetic instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
_EPOCH = date(1970, 1, 1)

_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTHS = "January February March April May June July August September October November December".split()


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight on that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_on_or_before(timestamp: Column, day: date) -> Column:
    """Return whether `timestamp` is on or before `day`, as a simple comparison that allows predicate pushdown."""
    return timestamp <= timestamp_ntz_literal(
        datetime.combine(day, datetime.max.time())
    )


def to_day(timestamp: Column) -> Column:
    """Cast a timestamp to its calendar date."""
    return timestamp.cast("date")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(to_day(timestamp), "month")


def month_label(timestamp: Column) -> Column:
    """Format the month as 'yyyy-MM'."""
    return F.date_format(to_day(timestamp), "yyyy-MM")


def calendar_months_between(end: Column, start: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def weekday_name(timestamp: Column) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.lit(_WEEKDAYS), F.weekday(to_day(timestamp)))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal to add to a local timestamp or compare with a timestamp difference."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def epoch_micros(timestamp: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    return (
        (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(20, 6)") * 1_000_000
    ).cast("bigint")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `timestamp`."""
    micros = epoch_micros(timestamp)
    width_micros = F.lit(width // timedelta(microseconds=1))
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return the seven published calendar columns. Despite its name, `Month_Number` holds the month name."""
    day = to_day(timestamp)
    month_name = F.get(F.lit(_MONTHS), F.month(day) - 1)
    microsecond = F.pmod(epoch_micros(timestamp), F.lit(1_000_000))
    time_of_day = F.concat_ws(
        ":",
        *(_zero_pad(extract(timestamp), 2) for extract in (F.hour, F.minute, F.second)),
    )
    return {
        "Date": day,
        "Time": F.when(microsecond == 0, time_of_day).otherwise(
            F.concat(time_of_day, F.lit("."), _zero_pad(microsecond, 6))
        ),
        "Year": F.year(day),
        "Month_Number": month_name,
        "Month_Year": F.concat(month_name, F.lit("-"), F.year(day)),
        "Week_Number": F.weekofyear(day),
        "Day_of_Week": weekday_name(day),
    }


def _zero_pad(number: Column, digits: int) -> Column:
    return F.lpad(number.cast("string"), digits, "0")
