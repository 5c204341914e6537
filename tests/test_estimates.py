"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from shelfcast.queries import monitoring, stock
from shelfcast.reports.sketches import estimate_feature_deciles, estimate_sku_counts
from tests.comparison import compute_ground_truth, to_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def assert_close_rank(quantile, probability, sorted_values):
    assert sorted_values[0] <= quantile <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, quantile)
        <= (probability + 0.001) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, quantile)
        >= (probability - 0.001) * len(sorted_values) - 1
    )


def test_sku_counts_within_tolerance(spark, data_dir):
    exact = to_sorted_rows(compute_ground_truth(data_dir, "exact_sku_counts"))
    for actual, expected in zip(
        to_sorted_rows(stock.approx_sku_counts(spark, data_dir)), exact, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert_close_count(actual[3], expected[3])
        assert_close_count(actual[4], expected[4])


def test_high_cardinality_counts_are_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS itemsku",
        "'deli' AS department",
        "current_date AS daydate",
        "id % 2 AS dailyboh",
    )
    counts = to_sorted_rows(estimate_sku_counts(df).select("skus", "skus_out"))
    assert_close_count(counts[0][0], 30_000)
    assert_close_count(counts[0][1], 15_000)
    assert (
        to_sorted_rows(
            estimate_sku_counts(df.union(df).repartition(5)).select("skus", "skus_out")
        )
        == counts
    )


def test_trailing_stockouts_within_tolerance(spark, data_dir):
    exact = to_sorted_rows(compute_ground_truth(data_dir, "exact_trailing_stockouts"))
    estimates = to_sorted_rows(stock.approx_trailing_stockouts(spark, data_dir))
    for actual, expected in zip(estimates, exact, strict=True):
        assert actual[:3] == expected[:3]
        assert_close_count(actual[3], expected[3])


def test_error_quantiles_within_tolerance(spark, data_dir):
    exact = to_sorted_rows(compute_ground_truth(data_dir, "sorted_errors_per_run"))
    estimates = to_sorted_rows(monitoring.approx_error_quantiles(spark, data_dir))
    for (run, n, *quantiles), (exact_run, errors) in zip(estimates, exact, strict=True):
        assert (run, n) == (exact_run, len(errors))
        for quantile, probability in zip(quantiles, (0.5, 0.75, 0.9), strict=True):
            assert_close_rank(quantile, probability, errors)


def test_feature_deciles_within_tolerance(spark, data_dir):
    exact = dict(
        to_sorted_rows(compute_ground_truth(data_dir, "sorted_values_per_feature"))
    )
    estimates = to_sorted_rows(stock.approx_feature_deciles(spark, data_dir))
    assert len(estimates) == 24 * 9
    for feature, decile, n, quantile in estimates:
        assert n == len(exact.get(feature, []))
        if n:
            assert_close_rank(quantile, decile / 10, exact[feature])
        else:
            assert quantile is None


def test_deciles_within_tolerance_when_input_exceeds_sketch_capacity(spark):
    num_rows = 2_000_000
    for row in estimate_feature_deciles(
        spark.range(0, num_rows, 1, 70), ["id"]
    ).collect():
        assert_close_rank(row.cut_value, row.decile / 10, range(num_rows))
