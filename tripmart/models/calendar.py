"""The calendar dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.dates import day_name, is_weekend, month_name, year_month
from tripmart.operators.series import date_spine


def add_calendar_attributes(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Add calendar attributes. The week is ISO but the year is not: 2024-12-30 is week 1."""
    return df.withColumns(
        {
            "year": expr(f"bigint(year({date_col}))"),
            "month": expr(f"bigint(month({date_col}))"),
            "day_of_month": expr(f"bigint(day({date_col}))"),
            "iso_day_of_week": expr(f"weekday({date_col}) + 1L"),
            "day_name": day_name(date_col),
            "month_name": month_name(date_col),
            "iso_week": expr(f"bigint(weekofyear({date_col}))"),
            "is_weekend": is_weekend(date_col),
            "year_month": year_month(date_col),
        }
    )


def dim_date(fact: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last trip date, so time series have no gaps."""
    return add_calendar_attributes(date_spine(fact, "trip_date"))
