"""Tests for labels, rolling features and splits against hand-computed values."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from shelfcast.config import PanelSettings
from shelfcast.errors import InputError
from shelfcast.operators import labels, rolling, splits
from shelfcast.operators.calendar import fill_day_of_week
from shelfcast.operators.sku_codes import build_sku_dictionary, encode_skus
from shelfcast.queries.preparation import assign_group_folds
from tests.builders import NAN, WORKED_EXAMPLE, november_date, panel, series
from tests.comparison import assert_same_rows, compute_ground_truth, to_sorted_rows


@pytest.fixture(scope="module")
def example(spark):
    return panel(spark, *WORKED_EXAMPLE)


@pytest.fixture(scope="module")
def prepared(example):
    return splits.prepare_panel(example).orderBy("daydate").collect()


def get_sku_values(rows, sku, column):
    return [row[column] for row in rows if row.itemsku == sku]


@pytest.mark.parametrize(
    ("sku", "expected"),
    [
        (1, [3, 2, 1, 0, None, None]),
        (2, [0, None, None, None, None, None]),
        (3, [None] * 6),
        (4, [1, 0, None, None, None, None]),
        (5, [None] * 6),
        (90000000007, [5, 1, 0]),
    ],
)
def test_labels_use_only_first_exact_zero_balance(prepared, sku, expected):
    assert get_sku_values(prepared, sku, "days_to_oos") == expected


@pytest.mark.parametrize(
    ("sku", "name", "expected"),
    [
        (1, "boh_mean_3", [6, 5, 4, 2, 2.333333, 1.666667]),
        (1, "boh_std_3", [0, 1.414214, 2, 2, 2.516611, 2.886751]),
        (1, "is_holiday", [0, 0, 0, 0, 0, 1]),
        (5, "boh_mean_3", [None, 4, 4, 3, 0.5, 0.666667]),
        (5, "boh_std_3", [0, 0, 0, 1.414214, 2.121320, 1.527525]),
        (90000000007, "boh_mean_3", [8, 5, 3.333333]),
    ],
)
def test_window_frames_are_row_based_and_skip_missing_balances(
    prepared, sku, name, expected
):
    assert get_sku_values(prepared, sku, name) == pytest.approx(expected, abs=1e-6)


def test_series_with_missing_balance_is_not_always_zero(example):
    assert to_sorted_rows(labels.always_zero_series(example)) == [(1, 2)]
    assert to_sorted_rows(
        labels.always_zero_series(example, as_of=november_date(23))
    ) == [(1, 2), (1, 6)]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (PanelSettings(), [("holdout", 20, 3), ("train", 7, 7)]),
        (
            PanelSettings(exclude_always_zero=False),
            [("holdout", 20, 3), ("train", 8, 8)],
        ),
        (PanelSettings(cutoff=november_date(28)), [("train", 10, 10)]),
    ],
)
def test_split_sizes(example, settings, expected):
    result = splits.assign_splits(labels.add_labels(example), settings)
    assert (
        to_sorted_rows(
            result.groupBy("split").agg(F.count("*"), F.count("days_to_oos"))
        )
        == expected
    )


def test_string_keys_preserve_training_row_count(example):
    with_string_keys = example.withColumn("itemsku", F.concat(F.lit("sku-"), "itemsku"))
    assert splits.training_rows(splits.prepare_panel(with_string_keys)).count() == 7


@pytest.mark.parametrize(
    "faulty", [{"series": ("storeid",)}, {"windows": (0,)}, {"windows": ()}]
)
def test_invalid_settings_raise_input_error(faulty):
    with pytest.raises(InputError):
        PanelSettings(**faulty)


def test_day_of_week_is_derived_when_column_is_missing(example):
    result = (
        fill_day_of_week(example.drop("dayofweek"))
        .filter("itemsku = 1")
        .orderBy("daydate")
    )
    assert [row.dayofweek for row in result.collect()] == [5, 6, 0, 1, 2, 3]


def test_unseen_skus_are_encoded_as_null(example):
    encoded = encode_skus(example, build_sku_dictionary(labels.add_labels(example)))
    codes = dict(to_sorted_rows(encoded.select("itemsku", "sku_code")))
    assert codes == {1: 0, 2: None, 3: None, 4: 1, 5: None, 6: 2, 90000000007: 3}


@pytest.mark.parametrize(("size", "windows"), [(600, (3, 7)), (20, (1, 9)), (20, (1,))])
@pytest.mark.usefixtures("many_tasks")
def test_splitting_skewed_series_preserves_rolling_features(
    spark, monkeypatch, size, windows
):
    rng = random.Random(size)
    days = sorted(rng.choices([1, 2, 2, 2, 2, 2, 9], k=size))
    balances = [rng.choice([None, NAN, 0, *range(-3, 40, 3)]) for _ in days]
    skewed_series = [
        row for day, boh in zip(days, balances) for row in series(7, [boh], day)
    ]
    inventory = panel(spark, skewed_series, *WORKED_EXAMPLE)
    settings = PanelSettings(windows=windows)
    expected = splits.prepare_panel(inventory, settings)

    monkeypatch.setattr(rolling, "LONG_SERIES_ROWS", 10)
    assert rolling.find_skewed_series(inventory, settings.series).row_count == size
    assert_same_rows(splits.prepare_panel(inventory, settings), expected)
    assert_same_rows(
        splits.prepare_labelled_rows(inventory, settings),
        splits.evaluable_rows(expected),
    )

    rolling_features = rolling.add_rolling_balance(inventory, windows=windows)
    window_size = max(windows)
    frames = [balances[max(0, end - window_size) : end] for end in range(1, size + 1)]
    non_missing_frames = [
        [boh for boh in frame if boh is not None and boh is not NAN] for frame in frames
    ]
    means = get_sku_values(
        rolling_features.orderBy("row_id").collect(), 7, f"boh_mean_{window_size}"
    )
    assert means == pytest.approx(
        [statistics.fmean(frame) if frame else None for frame in non_missing_frames]
    )


def test_latest_rolling_features_match_training_features(example):
    expected = rolling.add_rolling_balance(example).filter(
        F.col("daydate") == november_date(28)
    )
    assert_same_rows(rolling.latest_rolling_features(example), expected)


def test_folds_are_balanced_and_independent_of_partitioning(spark, medium_dir, request):
    folds = to_sorted_rows(assign_group_folds(spark, medium_dir))
    sku_row_counts = to_sorted_rows(
        compute_ground_truth(medium_dir, "training_rows_per_sku")
    )
    assert [row[:2] for row in folds] == sku_row_counts
    fold_sizes = [
        sum(row_count for _, row_count, fold in folds if fold == i) for i in range(5)
    ]
    assert min(fold_sizes) > 0
    assert max(fold_sizes) - min(fold_sizes) <= max(
        row_count for _, row_count in sku_row_counts
    )

    request.getfixturevalue("many_tasks")
    assert to_sorted_rows(assign_group_folds(spark, medium_dir)) == folds
