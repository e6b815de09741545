"""Tests for queries with no single exact result, using brute-force references or holdout error."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.analytics import forecasts
from lakemarts.analytics.zone_clusters import zone_demand_clusters
from lakemarts.analytics.zone_response import zone_weather_demand_fit
from lakemarts.models.trips import fct_trips
from lakemarts.plans.views import MartViews
from lakemarts.queries import HOLDOUT_START, analysis, transforms
from lakemarts.queries.catalog import sql_definitions
from lakemarts.schemas import LOAD_TIME, RAW_TRIP_KEY
from tests.support import (
    assert_same_table,
    make_df,
    raw_trips,
    run_sql,
    trip,
    collect_sorted_tuples,
)

SQL_DEFINITIONS = sql_definitions()
HOLDOUT_CUTOFF = np.datetime64(HOLDOUT_START)
VALID_TRIPS_SQL = (
    "SELECT * FROM raw_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime"
)


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_sets):
    return data_sets[request.param]


def run_reference_query(query_name, data_dir):
    return run_sql(SQL_DEFINITIONS[query_name], data_dir).to_pandas(
        integer_object_nulls=True
    )


def test_deduplication_keeps_top_ranked_row_per_trip_unchanged(spark, data_dir):
    deduplicated_df = transforms.deduplicate_trips(spark, data_dir)
    key_sql = ", ".join(RAW_TRIP_KEY)
    compared_columns = [*RAW_TRIP_KEY, LOAD_TIME, "total_amount"]
    expected_sql = f"""
        SELECT DISTINCT ON ({key_sql}) {", ".join(compared_columns)} FROM ({VALID_TRIPS_SQL})
        ORDER BY {LOAD_TIME} DESC, total_amount DESC NULLS LAST
    """
    assert_same_table(
        deduplicated_df.select(*compared_columns), run_sql(expected_sql, data_dir)
    )
    source_rows = set(map(repr, run_sql(VALID_TRIPS_SQL, data_dir).to_pylist()))
    assert set(map(repr, deduplicated_df.toArrow().to_pylist())) <= source_rows


@pytest.mark.parametrize("data_dir", ["sf0.1", "awkward", "empty"], indirect=True)
def test_route_estimates_are_within_five_percent(spark, data_dir):
    exact_counts_sql = f"""
        SELECT make_timestamp(tpep_pickup_datetime)::DATE AS day, count(*) AS trips,
               count(DISTINCT pulocationid || '>' || dolocationid) AS routes
        FROM ({VALID_TRIPS_SQL}) GROUP BY ALL ORDER BY day
    """
    estimates = collect_sorted_tuples(analysis.approx_daily_routes(spark, data_dir))
    expected_rows = run_sql(exact_counts_sql, data_dir).to_pylist()
    for (day, trips, routes), expected in zip(estimates, expected_rows, strict=True):
        assert (day, trips) == (expected["day"], expected["trips"])
        assert abs(routes - expected["routes"]) <= max(3, 0.05 * expected["routes"])


def test_tip_quantiles_are_observed_rates_within_rank_tolerance(spark, data_dir):
    trip_weather = run_reference_query("trip_weather_detail", data_dir)
    trip_weather = trip_weather[
        (trip_weather.payment_type == 1) & np.isfinite(trip_weather.tip_rate)
    ]
    result = collect_sorted_tuples(
        analysis.tip_rate_quantiles_by_weather(spark, data_dir)
    )
    assert [row[0] for row in result] == sorted(set(trip_weather.weather_category))
    for category, count, *quantiles in result:
        rates = trip_weather.tip_rate[
            trip_weather.weather_category == category
        ].to_numpy()
        assert count == len(rates) and quantiles == sorted(quantiles)
        for probability, rate in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            assert rate in rates
            assert (rates < rate).sum() <= (probability + 0.01) * count + 1
            assert (rates <= rate).sum() >= (probability - 0.01) * count - 1


def test_zone_fits_match_least_squares(spark, data_dir):
    samples = run_reference_query("build_derived_marts", data_dir).dropna(
        subset=["zone_id", "avg_temp_f"]
    )
    fits = collect_sorted_tuples(analysis.zone_weather_demand_fit(spark, data_dir))
    zone_groups = samples.groupby("zone_id")
    for (zone, count, *coefficients), (expected_zone, days) in zip(
        fits, zone_groups, strict=True
    ):
        design_matrix = np.column_stack(
            [np.ones(len(days)), days.avg_temp_f, days.total_precip_in]
        )
        solution, _, rank, _ = np.linalg.lstsq(design_matrix, days.trip_count)
        assert (zone, count) == (expected_zone, len(days))
        if count < 10 or rank < 3:
            assert coefficients == [None] * 3
        else:
            assert coefficients == pytest.approx(solution, rel=1e-6, abs=1e-8)


def test_zone_fits_without_a_unique_solution_are_null(spark):
    samples_by_zone = {
        1: [(7, 30.1 + day, 0.1 * (day % 3)) for day in range(10)],
        2: [(day, 30.1 + day, 0.3) for day in range(10)],
        3: [(day % 4, 30.1 + day, 0.1 * day) for day in range(10)],
        4: [(day, 30.1 + day, 0.1 * (day % 3)) for day in range(9)],
    }
    schema = (
        "zone_id bigint, trip_count bigint, avg_temp_f double, total_precip_in double"
    )
    mart_df = make_df(
        spark,
        schema,
        [(zone, *day) for zone, days in samples_by_zone.items() for day in days],
    )
    assert collect_sorted_tuples(zone_weather_demand_fit(mart_df)) == [
        (1, 10, 7.0, 0.0, 0.0),
        (2, 10, None, None, None),
        (3, 10, None, None, None),
        (4, 9, None, None, None),
    ]


def assert_stable_clusters(clusters_df, trips):
    trips = trips.dropna(subset="pickup_location_id")
    pickups_by_zone = trips.groupby("pickup_location_id").pickup_datetime
    hourly_counts = {
        zone: np.bincount(times.dt.hour, minlength=24)
        for zone, times in pickups_by_zone
    }
    rows = collect_sorted_tuples(clusters_df)
    assert [row[:2] for row in rows] == [
        (zone, counts.sum()) for zone, counts in hourly_counts.items()
    ]
    if not rows:
        return
    profiles = np.array([counts / counts.sum() for counts in hourly_counts.values()])
    labels = np.array([row[2] for row in rows])
    expected_labels = range(1, min(4, len(np.unique(profiles, axis=0))) + 1)
    assert set(labels) == set(expected_labels)
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in expected_labels]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()


def test_zone_clusters_converge(spark, data_dir):
    trips = run_reference_query("trips_full_refresh", data_dir)
    assert_stable_clusters(analysis.zone_demand_clusters(spark, data_dir), trips)


@pytest.mark.parametrize("hours", [[8], [8, 8, 9], [8] * 60 + [9, 10, 11]])
def test_clustering_handles_duplicate_profiles(spark, hours):
    rows = [
        trip(f"2026-01-05 {hour:02d}:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    trips_df = fct_trips(raw_trips(spark, *rows))
    assert_stable_clusters(
        zone_demand_clusters(trips_df), trips_df.toArrow().to_pandas()
    )


def test_clustering_recovers_from_empty_clusters(monkeypatch, spark, data_sets):
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda _: [np.zeros(24)] * 4)
    data_dir = data_sets["awkward"]
    trips = run_reference_query("trips_full_refresh", data_dir)
    assert_stable_clusters(analysis.zone_demand_clusters(spark, data_dir), trips)


@pytest.mark.parametrize(("size", "share"), [("sf0.01", 0.9), ("sf0.1", 0.65)])
def test_demand_forecast_beats_mean_baseline(spark, data_sets, size, share):
    hourly_counts = (
        run_reference_query("hourly_demand_series", data_sets[size])
        .groupby("trip_hour")
        .trip_count.first()
    )
    holdout = hourly_counts[hourly_counts.index >= HOLDOUT_CUTOFF]
    forecast = (
        analysis.hourly_demand_forecast(spark, data_sets[size]).toArrow().to_pandas()
    )
    forecast = forecast.set_index("trip_hour").sort_index()
    assert forecast.trip_count.equals(holdout)
    baseline_mae = (
        (holdout - hourly_counts[hourly_counts.index < HOLDOUT_CUTOFF].mean())
        .abs()
        .mean()
    )
    assert (holdout - forecast.predicted_trips).abs().mean() <= share * baseline_mae


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_duration_model_beats_median_baseline(spark, data_sets, size):
    trips = run_reference_query("trips_full_refresh", data_sets[size])
    training_median = trips.trip_duration_minutes[
        trips.pickup_datetime < HOLDOUT_CUTOFF
    ].median()
    result = analysis.trip_duration_model(spark, data_sets[size]).toArrow().to_pandas()
    median_abs_error = (
        (result.trip_duration_minutes - result.predicted_minutes).abs().median()
    )
    assert (
        median_abs_error
        <= 0.6 * (result.trip_duration_minutes - training_median).abs().median()
    )


def test_every_holdout_trip_gets_one_finite_non_negative_prediction(spark, data_dir):
    holdout_sql = f"""
        SELECT vendor_id AS vendorid, epoch_us(pickup_datetime) AS tpep_pickup_datetime,
               epoch_us(dropoff_datetime) AS tpep_dropoff_datetime, trip_duration_minutes
        FROM ({SQL_DEFINITIONS["trips_full_refresh"]}) WHERE pickup_datetime >= '{HOLDOUT_START}'
    """
    result = analysis.trip_duration_model(spark, data_dir).toArrow()
    assert_same_table(
        result.drop_columns("predicted_minutes"), run_sql(holdout_sql, data_dir)
    )
    assert all(
        0 <= minutes < math.inf for minutes in result["predicted_minutes"].to_pylist()
    )


@pytest.mark.parametrize("cutoff", [date(1900, 1, 1), date(1970, 1, 1), HOLDOUT_START])
def test_forecasts_are_valid_with_little_or_no_training_data(spark, data_sets, cutoff):
    forecast_df = analysis.hourly_demand_forecast(spark, data_sets["awkward"], cutoff)
    predictions = collect_sorted_tuples(forecast_df, "predicted_trips")
    assert predictions and all(0 <= trips < math.inf for (trips,) in predictions)


def test_holdout_labels_do_not_leak_into_predictions(spark, data_sets):
    views = MartViews.over(spark, data_sets["sf0.001"])
    trips_df = views.fct_trips
    weather_df = views.fct_weather_hourly
    is_holdout = F.to_date("pickup_datetime") >= HOLDOUT_START
    altered_holdout_df = trips_df.where(is_holdout).withColumn(
        "trip_duration_minutes", F.lit(999)
    )
    altered_trips_df = (
        trips_df.where(~is_holdout).union(altered_holdout_df).union(altered_holdout_df)
    )

    def predict_demand(df):
        return forecasts.forecast_hourly_demand(df, weather_df, HOLDOUT_START).drop(
            "trip_count"
        )

    def predict_durations(df):
        predictions_df = forecasts.predict_trip_durations(df, weather_df, HOLDOUT_START)
        return predictions_df.select("trip_id", "predicted_minutes").distinct()

    assert_same_table(predict_demand(altered_trips_df), predict_demand(trips_df))
    assert_same_table(predict_durations(altered_trips_df), predict_durations(trips_df))


def test_aggregated_samples_include_every_training_trip(spark, data_dir):
    views = MartViews.over(spark, data_dir)
    features_df = forecasts.build_trip_features(
        views.valid_trips, views.fct_weather_hourly, F.lit(True)
    )
    trip_counts = collect_sorted_tuples(
        forecasts.aggregate_duration_samples(features_df), "trips"
    )
    assert sum(count for (count,) in trip_counts) == views.valid_trips.count()


def test_model_learns_slow_zones_and_long_durations_despite_outliers(spark):
    training_trips = [trip(minutes=300)] * 900 + [
        trip(minutes=600, pulocationid=7)
    ] * 800
    training_trips += [trip(minutes=90_000, trip_distance=None)] * 20
    holdout_trips = [trip("2026-06-01 10:00", pulocationid=zone) for zone in (1, 7)]
    trips_df = fct_trips(raw_trips(spark, *training_trips, *holdout_trips))
    weather_df = make_df(spark, schemas.FCT_WEATHER_HOURLY, [])
    predictions_df = forecasts.predict_trip_durations(
        trips_df, weather_df, HOLDOUT_START
    )
    minutes = [
        value
        for _, value in collect_sorted_tuples(
            predictions_df, "pickup_location_id", "predicted_minutes"
        )
    ]
    assert minutes == pytest.approx([300, 600], rel=0.06)
