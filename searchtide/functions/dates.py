"""Date and time column expressions.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here converts them to zoned
timestamps, so no result depends on the session's time zone or locale.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    concat,
    element_at,
    explode,
    get,
    hour,
    last_day,
    lit,
    make_dt_interval,
    minute,
    sequence,
    substring,
    to_date,
    transform,
    trunc,
    when,
    year,
)

Day = date | Column

# Month labels used in the by-region history, in calendar order.
MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Supported watchlist timeframes and their lengths in months.
ONE_MONTH = "today 1-m"
THREE_MONTHS = "today 3-m"
WINDOW_MONTHS = (1, 3)

MINUTES_PER_DAY = 24 * 60

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_day(moment: Column | str) -> Column:
    """Convert a timestamp to a date."""
    return to_date(moment)


def day_literal(day: date) -> Column:
    """Build a literal for a date read from the data; plain ``lit`` fails on years before 1000."""
    return lit(day.isoformat()).cast("date")


def format_iso_date(moment: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``, the key format of the by-date history."""
    return to_day(moment).cast("string")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_label(day: Column | str) -> Column:
    """Return the three-letter English month abbreviation, such as ``Aug``."""
    return element_at(lit(list(MONTH_LABELS)), F.month(day))


def year_month(moment: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(format_iso_date(moment), 1, 7)


def add_year_to_label(label: Column, until: date) -> Column:
    """Resolve a label like ``Sep`` to its latest ``yyyy-MM`` up to ``until``; keep others as is."""
    months = [
        f"{until.year - (month > until.month):04}-{month:02}" for month in range(1, 13)
    ]
    position = array_position(lit(list(MONTH_LABELS)), label).cast("int")
    return coalesce(get(lit(months), position - 1), label)


def timeframe_months(timeframe: Column) -> Column:
    """Return the length of a timeframe in months, defaulting to 1 if it is null or unknown."""
    return when(timeframe == THREE_MONTHS, 3).otherwise(1)


def subtract_months(day: Day, months: int | Column = 1) -> Column:
    """Subtract months from a date, clamping to the last day of a shorter month."""
    return add_months(lit(day), -months)


def trailing_window_bounds(
    as_of: Day, months: int | Column = 1
) -> tuple[Column, Column]:
    """Return the inclusive start and end dates of the trailing window for a run on ``as_of``."""
    return subtract_months(as_of, months), lit(as_of)


def last_run_covering(day: Column, months: int) -> Column:
    """Return the latest run date whose window still includes ``day``."""
    shifted_day = add_months(day, months)
    return when(day == last_day(day), last_day(shifted_day)).otherwise(shifted_day)


def timeframe_label(start: Column | str, end: Column | str) -> Column:
    """Format an absolute timeframe as two space-separated ISO dates."""
    return concat(format_iso_date(start), lit(" "), format_iso_date(end))


def explode_days(start: Day, end: Day) -> Column:
    """Generate one row per day from ``start`` through ``end``; none if ``end`` is earlier."""
    start, end = lit(start), lit(end)
    return explode(when(start <= end, sequence(start, end)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate the first day of each month, from the month of ``start`` through that of ``end``."""
    month_diff = (year(end) - year(start)) * 12 + F.month(end) - F.month(start)
    first_month = month_start(start)
    return explode(
        transform(sequence(lit(0), month_diff), lambda n: add_months(first_month, n))
    )


def day_start(day: Day) -> Column:
    """Convert a date to a timestamp at midnight."""
    return lit(day).cast("timestamp_ntz")


def minutes_interval(minutes: int | Column) -> Column:
    """Build an interval of the given number of minutes."""
    return make_dt_interval(mins=lit(minutes))


def minute_of_day(moment: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(moment) * 60 + minute(moment)


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(to_day(moment)) + minutes_interval(hour(moment) * 60)


def week_start(moment: Column | str) -> Column:
    """Return the Monday on or before ``moment``."""
    return trunc(to_day(moment), "week")


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_day(moment), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def validate_date_range(start: date, end: date) -> None:
    """Raise ``ValueError`` if the date range ends before it starts."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before its start on {start}")
