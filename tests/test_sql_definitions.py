"""Tests that every query with an exact result matches its SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from lakemarts.queries.catalog import all_queries, sql_definitions
from tests.support import assert_same_table, get_physical_plan, run_sql

QUERIES = all_queries()
SQL_DEFINITIONS = sql_definitions()
DATA_SETS = ["sf0.01", "awkward", "empty"]
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

# Sort column and direction for each query that guarantees its output order.
SORT_ORDERS = {
    "borough_weather_sensitivity": ("delta_pct", "ascending"),
    "daily_demand_weather": ("trip_date", "ascending"),
    "daily_trip_summary": ("trip_date", "ascending"),
    "daily_weather_series": ("weather_date", "ascending"),
    "demand_by_hour": ("hour_of_day", "ascending"),
    "demand_by_precip_bucket": ("sort_key", "ascending"),
    "duration_fare_by_weather": ("avg_duration_minutes", "descending"),
    "hourly_demand_series": ("trip_hour", "ascending"),
    "payment_mix_by_weather": ("credit_card_pct", "descending"),
    "rainy_days": ("trip_date", "ascending"),
    "tip_rate_by_weather": ("avg_tip_rate", "descending"),
    "top_pickup_zones": ("trip_count", "descending"),
    "trips_by_temperature_band": ("band_low", "ascending"),
    "trips_by_weather_category": ("total_trips", "descending"),
}


@pytest.fixture(scope="module")
def results(request, spark, data_sets):
    """Yield futures for the selected queries, run concurrently because their results are small."""

    def run_query(name, data_set):
        result_df = QUERIES[name](spark, data_sets[data_set])
        return result_df, result_df.toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, *case) for case in dict.fromkeys(selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(results, data_sets, name, data_set):
    result_df, arrow_table = results[name, data_set].result()
    assert_same_table(arrow_table, run_sql(SQL_DEFINITIONS[name], data_sets[data_set]))
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))


@pytest.mark.parametrize("data_set", ["sf0.01"])
@pytest.mark.parametrize("name", SORT_ORDERS)
def test_query_returns_rows_in_expected_sort_order(results, name, data_set):
    _, arrow_table = results[name, data_set].result()
    assert arrow_table.num_rows > 1
    assert arrow_table.equals(arrow_table.sort_by([SORT_ORDERS[name]]))
