"""Fleet sizing: the bike and dock capacity required to meet trip demand."""

from pyspark.sql import DataFrame

from tripmart.functions.dates import hour_start
from tripmart.models.trips import STATION_KEYS
from tripmart.operators.rows import stack
from tripmart.operators.series import balance_extremes
from tripmart.schemas import UNKNOWN


def station_rebalancing_need(fact_df: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to avoid intraday rebalancing."""
    events_df = stack(
        fact_df.filter("is_valid_duration"),
        [],
        station_key=list(STATION_KEYS),
        instant=["started_at", "ended_at"],
        departures=["1", "0"],
        arrivals=["0", "1"],
    ).selectExpr("*", "date(instant) AS event_date", "arrivals - departures AS change")
    group_keys = ["station_key", "event_date"]
    count_cols = ["departures", "arrivals"]
    station_events_df = events_df.filter(f"station_key != '{UNKNOWN}'")
    return balance_extremes(
        station_events_df, group_keys, "instant", "change", count_cols
    ).selectExpr(
        *group_keys,
        *count_cols,
        "greatest(-lowest, 0) AS bikes_needed",
        "greatest(highest, 0) AS docks_needed",
    )


def concurrent_rides(fact_df: DataFrame) -> DataFrame:
    """Compute rides started, active rides and peak concurrency for each clock hour.

    Rides are split at hour boundaries, of which a valid ride crosses at most 24. Each hour then
    gets an independent sweep starting from zero, which avoids a global running total.
    """
    last_instant = "ended_at - INTERVAL 1 MICROSECOND"
    segments_df = (
        fact_df.filter("is_valid_duration")
        .withColumn("first_hour", hour_start("started_at"))
        .selectExpr(
            "started_at",
            "ended_at",
            "first_hour",
            f"explode(sequence(0, int(({last_instant} - first_hour) DIV INTERVAL 1 HOUR))) AS nth",
        )
        .selectExpr("*", "first_hour + make_dt_interval(0, nth) AS hour_start")
    )
    hour_end = "hour_start + INTERVAL 1 HOUR"
    events_df = stack(
        segments_df,
        ["hour_start"],
        instant=["greatest(started_at, hour_start)", f"least(ended_at, {hour_end})"],
        change=["1", "-1"],
        rides_started=["int(nth = 0)", "0"],
        rides_active=["1", "0"],
    )
    count_cols = ["rides_started", "rides_active"]
    return balance_extremes(
        events_df, ["hour_start"], "instant", "change", count_cols
    ).selectExpr("hour_start", *count_cols, "highest AS peak_rides")
