"""Test the generic operators against brute-force results, on both small- and large-table plans."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.support.compare import sort_rows, rows
from tests.support.plain import great_circle_distance_m
from tripmart.operators import joins, nearest, ordered, series
from tripmart.operators.checkpoints import checkpoint_with_metrics
from tripmart.schemas import DATE, DOUBLE, LONG, TEXT, WALL_CLOCK, schema
from tripmart.session import BROADCAST_BYTES, GROUP_ROWS, create_local_df

SKEWED_KEYS = ["hot"] * 400 + [None] * 200 + ["pair", "pair", "single", "absent"]


@pytest.fixture
def skewed(spark):
    return create_local_df(spark, enumerate(SKEWED_KEYS), schema(number=LONG, key=TEXT))


@pytest.mark.parametrize("in_loop", [False, True])
def test_checkpoint_reports_row_count_size_and_metrics(skewed, in_loop):
    table, metrics = checkpoint_with_metrics(skewed, in_loop, highest="max(number)")
    assert (table.rows, metrics) == (
        len(SKEWED_KEYS),
        {"highest": len(SKEWED_KEYS) - 1},
    )
    assert table.size_bytes > sum(len(key or "") + 8 for key in SKEWED_KEYS)
    assert rows(table.df) == list(enumerate(SKEWED_KEYS))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup(spark, either_plan, skewed, how):
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        (None, "c"),
        ("pair", "d"),
        ("single", "no"),
        ("", "e"),
    ]
    expected = []
    for number, key in enumerate(SKEWED_KEYS):
        matches = [
            (number, key, label)
            for k, label in lookup_rows
            if k == key and label != "no"
        ]
        expected += {
            "left": matches or [(number, key, None)],
            "inner": matches,
            "semi": [(number, key)] * bool(matches),
            "anti": [(number, key)] * (not matches),
        }[how]
    lookup_df = create_local_df(spark, lookup_rows, schema(key=TEXT, label=TEXT))
    assert rows(
        joins.lookup(skewed, lookup_df, "key", how, "label != 'no'")
    ) == sort_rows(expected)


def test_lookup_distributes_hot_key_when_broadcast_is_disabled(configure, skewed):
    configure(BROADCAST_BYTES, 0)
    configure(GROUP_ROWS, 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined = joins.lookup(skewed, skewed.select("key").distinct(), "key")
    partition_counts = Counter(rows(joined, "key", spark_partition_id()))
    assert max(partition_counts.values()) < SKEWED_KEYS.count("hot") * 0.6


def test_split_duplicate_candidates_preserves_rows_and_flags_all_duplicates(
    either_plan, skewed
):
    unique, candidates = (
        rows(df) for df in joins.split_duplicate_candidates(skewed, ["key"])
    )
    assert sort_rows(unique + candidates) == list(enumerate(SKEWED_KEYS))
    assert {key for _, key in unique} <= {"single", "absent"}


def test_running_totals(either_plan, skewed):
    totals = ordered.running_totals(skewed, ["key"], [desc("number")], ["number"])
    groups = {
        key: [n for n, k in enumerate(SKEWED_KEYS) if k == key]
        for key in set(SKEWED_KEYS)
    }
    assert rows(totals) == [
        (number, key, sum(n for n in groups[key] if n > number), sum(groups[key]))
        for number, key in enumerate(SKEWED_KEYS)
    ]


def test_exact_quantiles(either_plan, skewed):
    values = skewed.withColumn("value", expr("nullif(number * number % 211, 0)"))
    probabilities = {"lowest": 0.0, "median": 0.5, "p99": 0.99, "highest": 1.0}
    actual = rows(ordered.exact_quantiles(values, ["key"], "value", probabilities))
    assert {row[0] for row in actual} == set(SKEWED_KEYS)
    for key, count, *quantiles in actual:
        group = [n * n % 211 for n, k in enumerate(SKEWED_KEYS) if k == key and n % 211]
        assert count == len(group)
        assert quantiles == pytest.approx(
            np.quantile(group, list(probabilities.values()))
        )


def test_balance_extremes(spark):
    rng = random.Random(1)
    midnight = datetime(2024, 3, 10)
    events = [
        (
            rng.choice("ab"),
            midnight + timedelta(minutes=rng.randrange(200)),
            rng.choice([-1, 1]),
        )
        for _ in range(900)
    ]
    df = create_local_df(
        spark, events, schema(key=TEXT, instant=WALL_CLOCK, change=LONG)
    )
    expected = []
    for key in "ab":
        key_events = [(instant, change) for k, instant, change in events if k == key]
        deltas = [
            sum(c for i, c in key_events if i == instant)
            for instant in sorted(dict(key_events))
        ]
        expected.append((key, min(accumulate(deltas)), max(accumulate(deltas))))
    assert (
        rows(series.balance_extremes(df, ["key"], "instant", "change", [])) == expected
    )


def test_detects_and_fills_date_gap_on_leap_day(spark):
    days = [date(2024, 2, 28) + timedelta(n) for n in range(4)]
    daily = create_local_df(
        spark, [(days[0], 5), (days[2], 6), (days[3], 7)], schema(day=DATE, n=LONG)
    )
    assert rows(series.date_gaps(daily, "day")) == [(days[0], days[2], 0)]
    assert rows(series.fill_idle_days(daily, "day", ["n"])) == list(
        zip(days, [5, 0, 6, 7])
    )


def test_date_gaps_reports_duplicate_counts(spark):
    days = [(date(2024, 1, day),) for day in (1, 1, 2, 3, 3, 3, 5, 5)] + [(None,)] * 2
    actual = rows(
        series.date_gaps(create_local_df(spark, days, schema(day=DATE)), "day")
    )
    assert [(a.day, b and b.day, n) for a, b, n in actual] == [
        (1, 2, 1),
        (3, 5, 2),
        (5, None, 1),
    ]


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_places_handles_dense_clusters_pole_and_antimeridian(spark, k):
    rng = random.Random(k)

    def sample_near(lat, lng, spread, count):
        jittered = [
            (lat - rng.random() * spread, lng + rng.gauss(0, spread))
            for _ in range(count)
        ]
        return [
            (latitude, (longitude + 180) % 360 - 180)
            for latitude, longitude in jittered
        ]

    coords = sample_near(40.7, -74, 0.02, 150) + sample_near(40.7, -74, 0.0004, 300)
    coords += sample_near(0, 180, 0.002, 20)
    coords += [(40.7, -74.0)] * 100 + [(89.999, lng) for lng in (-170.0, 10.0, 100.0)]
    places = [(f"p{i:03}", *coord) for i, coord in enumerate(coords)]
    points = set(
        coords[::5] + sample_near(40.7, -74, 0.03, 80) + [(90.0, 0.0), (-45.0, 0.0)]
    )

    expected = []
    for point in points:
        by_distance = sorted(
            (great_circle_distance_m(*point, lat, lng), name)
            for name, lat, lng in places
        )
        expected += [
            (*point, name) for distance, name in by_distance[:k] if distance <= 300
        ]
    actual = nearest.nearest_places(
        create_local_df(spark, points, schema(lat=DOUBLE, lng=DOUBLE)),
        create_local_df(
            spark, places, schema(place_id=TEXT, place_lat=DOUBLE, place_lng=DOUBLE)
        ),
        k,
        radius_m=300,
    )
    assert rows(actual, "lat", "lng", "place_id") == sort_rows(expected)
