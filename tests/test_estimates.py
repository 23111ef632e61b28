"""Tests that approximate aggregates match the exact results within their stated error bounds."""

import math

import pytest

from airledger.plans.audits import active_device_counts, latency_percentiles
from airledger.plans.stations import city_pm25_quantiles
from tests.compare import collect_records, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_by_key(approx_results, exact_results, *key_columns):
    """Pair approximate and exact rows by key, asserting that keys and reading counts match."""
    approx_by_key, exact_by_key = (
        {
            tuple(row[column] for column in key_columns): row
            for row in collect_records(results)
        }
        for results in (approx_results, exact_results)
    )
    assert approx_by_key.keys() == exact_by_key.keys()
    assert all(
        approx_by_key[key]["reading_count"] == exact_by_key[key]["reading_count"]
        for key in approx_by_key
    )
    return [(approx_by_key[key], exact_by_key[key]) for key in approx_by_key]


def get_values_near_quantile(sorted_values, quantile, rank_error):
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    return sorted_values[
        min_rank - 1 : math.ceil((quantile + rank_error) * len(sorted_values))
    ]


def test_latency_percentiles(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('hour', processed_at) AS hour_start, count(*) AS reading_count,
            list_sort(list(processing_latency_ms)) AS latencies
        FROM result GROUP BY 1"""
    exact_results = run_sql(data_dir, "enrich_readings", exact_sql)
    for approx, exact in pair_by_key(
        latency_percentiles(spark, data_dir), exact_results, "hour_start"
    ):
        assert (
            approx["p50_ms"]
            <= approx["p95_ms"]
            <= approx["p99_ms"]
            <= approx["max_latency_ms"]
        )
        assert approx["max_latency_ms"] == exact["latencies"][-1]
        for percentile in (50, 95, 99):
            assert approx[f"p{percentile}_ms"] in get_values_near_quantile(
                exact["latencies"], percentile / 100, 0.002
            )


def test_city_quantiles(spark, data_dir):
    exact_sql = """
        SELECT coalesce(nullif(country, ''), 'Unknown') AS country,
            coalesce(nullif(city, ''), 'Unknown') AS city, utc_day,
            count(*) AS reading_count, list_sort(list(pm25)) AS levels
        FROM result JOIN locations USING (location_id) GROUP BY 1, 2, 3"""
    exact_results = run_sql(data_dir, "valid_archive", exact_sql)
    approx_df = city_pm25_quantiles(spark, data_dir)
    for approx, exact in pair_by_key(
        approx_df, exact_results, "country", "city", "utc_day"
    ):
        assert approx["p50_pm25"] <= approx["p90_pm25"] <= approx["p98_pm25"]
        for percentile in (50, 90, 98):
            assert approx[f"p{percentile}_pm25"] in get_values_near_quantile(
                exact["levels"], percentile / 100, 0.005
            )


def test_active_device_counts(spark, data_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, ts) AS period_start, count(*) AS reading_count,
            count(DISTINCT device_id) AS devices, count(DISTINCT location_id) AS stations
        FROM (SELECT *, unnest(['HOUR', 'DAY', 'WEEK']) AS grain FROM result) GROUP BY 1, 2"""
    exact_results = run_sql(data_dir, "assessed_readings", exact_sql)
    approx_df = active_device_counts(spark, data_dir)
    for approx, exact in pair_by_key(approx_df, exact_results, "grain", "period_start"):
        assert approx["device_estimate"] == pytest.approx(exact["devices"], rel=0.05)
        assert approx["location_estimate"] == pytest.approx(exact["stations"], rel=0.05)
