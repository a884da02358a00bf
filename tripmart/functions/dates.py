"""Month keys, calendar names and wall-clock arithmetic.

Trip timestamps are timezone-naive. `date_format`, `date_trunc` and `timestampdiff` are avoided
because they convert through the session time zone and shift values at DST transitions.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lpad, overlay, translate, when

# English names, in ISO order.
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

_MONTH_KEY_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"


def is_month_key(text: str) -> bool:
    """Return whether a string is a valid `YYYYMM` month key."""
    return re.fullmatch(_MONTH_KEY_PATTERN, text) is not None


def parse_month(text: str) -> str:
    """Parse `YYYY-MM` or `YYYYMM` into a `YYYYMM` month key, raising ValueError if invalid."""
    key = str(text).replace("-", "")
    if not is_month_key(key):
        raise ValueError(f"{text!r} is not a month; write YYYY-MM or YYYYMM")
    return key


def month_before(reference_date: date) -> str:
    """Return the key of the previous calendar month relative to a date or datetime."""
    year, month = divmod(reference_date.year * 12 + reference_date.month - 2, 12)
    return f"{year:04}{month + 1:02}"


def try_parse_month(text: Column) -> Column:
    """Parse a column like `parse_month`, returning null for invalid values."""
    key = translate(text, "-", "")
    return when(key.rlike(rf"\A{_MONTH_KEY_PATTERN}\z"), key)


def month_number(column: str) -> Column:
    """Return a date or timestamp as a `YYYYMM` integer, much cheaper per row than a string."""
    return expr(f"year({column}) * 100 + month({column})")


def month_key_to_number(key: str) -> Column:
    """Cast a month key to an integer comparable with `month_number`, or null if malformed."""
    return expr(f"IF(octet_length({key}) = 6, try_cast({key} AS INT), NULL)")


def month_key(column: str) -> Column:
    """Format a date or timestamp as `YYYYMM`."""
    return lpad(month_number(column).cast("string"), 6, "0")


def month_label(key: Column) -> Column:
    """Format a month key as `YYYY-MM`."""
    return overlay(key, lit("-"), 5, 0)


def year_month(column: str) -> Column:
    """Format a date or timestamp as `YYYY-MM`."""
    return month_label(month_key(column))


def first_of_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return expr(f"trunc(date({column}), 'month')")


def day_name(column: str) -> Column:
    """Return the day name, `Monday` to `Sunday`."""
    return _name_at_position(f"weekday({column}) + 1", DAY_NAMES)


def month_name(column: str) -> Column:
    """Return the month name, `January` to `December`."""
    return _name_at_position(f"month({column})", MONTH_NAMES)


def is_weekend(column: str) -> Column:
    """Return true for Saturday and Sunday."""
    return expr(f"weekday({column}) >= 5")


def clock_seconds_sql(column: str) -> str:
    """Build SQL for wall-clock seconds since the epoch, floored to a whole second."""
    # `unix_timestamp` truncates towards zero, which rounds pre-1970 timestamps up.
    is_rounded_up = f"{column} < TIMESTAMP_NTZ '1970-01-01' AND extract(SECOND FROM {column}) % 1 > 0"
    return f"(unix_timestamp({column}) - IF({is_rounded_up}, 1, 0))"


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return expr(
        f"CAST(date({column}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))"
    )


def descending_time_key(column: str) -> Column:
    """Return a sort key that orders later timestamps first, for use in `min(struct(...))`."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01' - {column}")


def _name_at_position(position: str, names: list[str]) -> Column:
    return expr(f"elt({position}, {', '.join(map(repr, names))})")
