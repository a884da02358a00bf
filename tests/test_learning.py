"""Tests that models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support import build, messy
from tests.support.build import make_station, make_trip
from tests.support.compare import rows, run_sql
from tripmart.analytics.weather import daily_weather_demand
from tripmart.dataset import Dataset
from tripmart.learning import anomalies, clusters, demand, queries
from tripmart.learning import trips as trip_models
from tripmart.sql_twins import get_sql

CUTOFF = date.fromisoformat(queries.CUTOFF)
PREDICTIONS = {
    queries.weather_demand_model: "predicted_trips BETWEEN 0 AND 1e9",
    queries.station_demand_forecast: "predicted_trips BETWEEN 0 AND 1e9",
    queries.trip_duration_model: "predicted_seconds BETWEEN 1 AND 86400",
    queries.rider_type_model: "casual_probability BETWEEN 0 AND 1",
    queries.destination_model: "predicted_station != 'UNKNOWN'",
    queries.station_usage_clusters: "cluster IN (0, 1, 2)",
    queries.trip_anomaly_scores: "anomaly_score BETWEEN 0 AND 1e9",
}


@pytest.fixture(scope="module")
def fact(medium_dir):
    return run_sql(medium_dir, get_sql("fct_trips")).to_pandas()


def result(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def within_cluster_sum_of_squares(profiles, labels):
    return sum(
        ((grp - grp.mean()) ** 2).to_numpy().sum()
        for _, grp in profiles.groupby(labels)
    )


def test_weather_demand_model_beats_mean_baseline(spark, medium_dir):
    daily = run_sql(medium_dir, get_sql("daily_weather_demand")).to_pandas()
    daily = daily.dropna(subset=["tmax_c", "prcp_mm"])
    is_held_out = pd.to_datetime(daily.date_day).dt.day % 5 == 0
    preds = result(queries.weather_demand_model, spark, medium_dir)
    assert sorted(preds.date_day) == sorted(daily.date_day[is_held_out])
    baseline_error = (preds.trips - daily.trips[~is_held_out].mean()).abs().mean()
    assert (preds.trips - preds.predicted_trips).abs().mean() <= 0.7 * baseline_error


def test_station_forecast_beats_mean_baseline(spark, large_dir):
    fact = run_sql(large_dir, get_sql("fct_trips")).to_pandas()
    preds = result(queries.station_demand_forecast, spark, large_dir)
    # With fewer trips, sampling noise in the counts masks any improvement over the baseline.
    assert preds.trips_started.sum() >= 5000
    horizon_start = preds.date_day.min()
    trips = fact[fact.start_station_key != "UNKNOWN"]
    departures = trips[trips.trip_date < horizon_start].start_station_key.value_counts()
    holdout_origins = trips[trips.trip_date >= horizon_start].start_station_key
    assert (
        len(preds) == 28 * len(departures)
        and preds.date_day.max() == fact.trip_date.max()
    )
    assert preds.trips_started.sum() == holdout_origins.isin(departures.index).sum()
    baseline = (
        preds.station_key.map(departures) / (horizon_start - fact.trip_date.min()).days
    )
    baseline_error = np.linalg.norm(preds.trips_started - baseline)
    assert (
        np.linalg.norm(preds.trips_started - preds.predicted_trips)
        <= 0.9 * baseline_error
    )


def test_trip_duration_model_beats_median_baseline(spark, medium_dir, fact):
    trips = fact[fact.is_valid_duration.eq(True)]
    trips = trips[
        (trips.start_station_key != "UNKNOWN") & (trips.end_station_key != "UNKNOWN")
    ]
    preds = result(queries.trip_duration_model, spark, medium_dir)
    assert len(preds) == (trips.trip_date >= CUTOFF).sum()
    baseline = trips.duration_seconds[trips.trip_date < CUTOFF].median()
    baseline_error = (preds.duration_seconds - baseline).abs().median()
    assert (
        preds.duration_seconds - preds.predicted_seconds
    ).abs().median() <= 0.6 * baseline_error


def test_rider_type_model_meets_auc_threshold(spark, medium_dir):
    preds = result(queries.rider_type_model, spark, medium_dir)
    casual, member = (
        preds.casual_probability[preds.rider_type == t] for t in ("casual", "member")
    )
    assert np.greater.outer(casual.to_numpy(), member.to_numpy()).mean() >= 0.7


def test_destination_model_beats_majority_class_baseline(spark, medium_dir, fact):
    trips = fact[
        (fact.start_station_key != "UNKNOWN") & (fact.end_station_key != "UNKNOWN")
    ]
    train_labels = trips.end_station_key[trips.trip_date < CUTOFF]
    preds = result(queries.destination_model, spark, medium_dir)
    assert set(preds.predicted_station) <= set(train_labels)
    n_correct = (preds.predicted_station == preds.end_station_key).sum()
    assert n_correct >= 1.2 * (preds.end_station_key == train_labels.mode()[0]).sum()


def test_cluster_inertia_is_close_to_best_reference_kmeans_run(spark, medium_dir, fact):
    counts = pd.crosstab(fact.start_station_key, fact.start_hour).drop("UNKNOWN")
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = rows(queries.station_usage_clusters(spark, medium_dir))
    assert [row[:2] for row in actual] == list(counts.sum(axis=1).items())
    labels = np.array([row[2] for row in actual])
    assert list(dict.fromkeys(labels)) == [0, 1, 2]

    best_inertia = np.inf
    for seed in range(40):
        centroids = profiles.sample(3, random_state=seed)
        for _ in range(15):
            deltas = profiles.to_numpy()[:, None] - centroids.to_numpy()
            assignments = (deltas**2).sum(axis=2).argmin(axis=1)
            centroids = profiles.groupby(assignments).mean()
        best_inertia = min(
            best_inertia, within_cluster_sum_of_squares(profiles, assignments)
        )
    assert within_cluster_sum_of_squares(profiles, labels) <= 1.1 * best_inertia


def test_identical_profiles_share_a_cluster(spark):
    hours = {"A": "08", "B": "17", "C": "08"}
    trips = [
        make_trip("1", f"2024-01-10 {hour}:00", origin=name)
        for name, hour in hours.items()
    ] * 20
    actual = rows(clusters.station_usage_clusters(build.fact(spark, trips)))
    assert actual == [("A", 20, 0), ("B", 20, 1), ("C", 20, 0)]


def test_detects_anomalies_missed_by_rule_based_flags(spark, medium_dir):
    outliers = [
        make_trip(
            "rocket",
            "2024-06-04 08:00",
            200,
            make_station("A", lat=40.70),
            make_station("B", lat=40.76),
        ),
        make_trip(
            "lost fix",
            "2024-06-04 08:00",
            900,
            make_station("A"),
            make_station("B", lat=0.0, lng=0.0),
        ),
    ]
    staged_df = Dataset(spark, medium_dir).staged.unionByName(
        build.staged(spark, outliers)
    )
    scores = (
        anomalies.trip_anomaly_scores(staged_df)
        .toArrow()
        .to_pandas()
        .set_index("ride_id")
    )
    assert len(scores) == staged_df.count() and scores.is_anomaly.mean() < 0.05
    actual = scores.loc[
        ["rocket", "lost fix"], ["is_anomaly", "is_flagged", "main_factor"]
    ]
    assert actual.to_numpy().tolist() == [
        [True, False, "pace"],
        [True, False, "distance"],
    ]


@pytest.mark.parametrize(
    "model, table, answer, decoy",
    [
        (trip_models.trip_duration_model, "staged", "duration_seconds", "77L"),
        (trip_models.rider_type_model, "staged", "rider_type", "'casual'"),
        (trip_models.destination_model, "fact", "end_station_key", "'elsewhere'"),
    ],
)
def test_trip_models_ignore_holdout_labels_and_row_order(
    spark, small_dir, model, table, answer, decoy
):
    input_df = getattr(Dataset(spark, small_dir), table).where(
        "duration_seconds BETWEEN 1 AND 86400"
    )
    masked_label = expr(f"IF(date(started_at) < '{CUTOFF}', {answer}, {decoy})")
    masked_df = input_df.withColumn(answer, masked_label).repartition(3)
    expected, actual = (
        model(df, queries.CUTOFF).drop(answer) for df in (input_df, masked_df)
    )
    assert rows(expected) == rows(actual)


def test_weather_model_ignores_holdout_labels(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    input_df = daily_weather_demand(dataset.fact, dataset.table("weather_readings"))
    masked_df = input_df.withColumn(
        "trips", expr("IF(day(date_day) % 5 = 0, 999, trips)")
    )
    expected, actual = (
        demand.weather_demand_model(df).drop("trips") for df in (input_df, masked_df)
    )
    assert rows(expected) == rows(actual)


def test_forecast_ignores_trips_within_horizon(spark, small_dir, tmp_path):
    names = ("raw_trips", "weather_readings")
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist() for name in names
    }
    original_df = queries.station_demand_forecast(spark, small_dir)
    horizon_start, station = original_df.selectExpr(
        "min(date_day)", "min(station_key)"
    ).first()
    tables["raw_trips"] += [
        make_trip("1", f"{horizon_start} 00:00", origin=station)
    ] * 500
    perturbed_df = queries.station_demand_forecast(
        spark, messy.write_tables(tmp_path, tables)
    )
    assert rows(perturbed_df.drop("trips_started")) == rows(
        original_df.drop("trips_started")
    )
    assert perturbed_df.where("trips_started >= 500").count() == 1


def test_single_trip_in_distance_bucket_gets_pace_score(spark):
    inliers = [
        make_trip("usual", seconds=500 + n, destination=make_station("B", lat=40.76))
        for n in range(99)
    ]
    outlier = make_trip("alone", seconds=5, destination=make_station("C", lat=41.5))
    scores = anomalies.trip_anomaly_scores(build.staged(spark, [*inliers, outlier]))
    assert rows(scores.where("pace_score IS NULL OR pace_score > 5"), "ride_id") == [
        ("alone",)
    ]


def test_insufficient_training_data_returns_null_predictions(spark):
    holdout = [make_trip("1", "2024-12-01")]
    for model, df in (
        (trip_models.trip_duration_model, build.staged(spark, holdout)),
        (
            trip_models.rider_type_model,
            build.staged(spark, [*holdout, make_trip("only members")]),
        ),
        (trip_models.destination_model, build.fact(spark, holdout)),
    ):
        assert [row[-1] for row in rows(model(df, queries.CUTOFF))] == [None]


@pytest.mark.parametrize("query", PREDICTIONS)
def test_edge_case_rows_get_valid_predictions(spark, messy_dir, query):
    validity_flags = rows(query(spark, messy_dir), expr(PREDICTIONS[query]))
    assert set(validity_flags) == {(True,)}


@pytest.mark.parametrize("query", PREDICTIONS)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
