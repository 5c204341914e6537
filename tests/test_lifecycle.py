"""Tests for multi-month data, the daily cycle and model versioning across reruns and interruptions."""

import pytest
from pyspark.sql import functions as F

from shelfcast.config import BoostingSettings
from shelfcast.errors import IncompleteOutputError
from shelfcast.model.datasets import build_labelled_splits
from shelfcast.operators.splits import prepare_panel
from shelfcast.plans.cycle import run_cycle
from shelfcast.plans.promotion import ModelRegistry, promote_if_better
from shelfcast.sources import schemas
from tests.builders import (
    make_dataframe,
    make_message,
    november_date,
    panel,
    make_depleting_series,
    series,
)
from tests.comparison import assert_same_rows, to_sorted_rows

SMALL_BOOSTING_SETTINGS = BoostingSettings(
    trees=2, learning_rate=0.5, max_depth=3, min_leaf_rows=2
)


@pytest.fixture(scope="module")
def month(spark):
    return panel(spark, *make_depleting_series())


def stop(*_):
    raise InterruptedError


def test_cycle_rerun_after_corrections_matches_fresh_run(spark, month, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.train(
        "v", month, build_labelled_splits(prepare_panel(month)), SMALL_BOOSTING_SETTINGS
    )
    artifact_paths = f"{registry.path('v')}/model", f"{registry.path('v')}/always_zero"

    def run_and_collect(snapshots_df, subdir):
        forecast_log_df, *other_dfs = run_cycle(
            snapshots_df,
            *artifact_paths,
            7,
            [november_date(24), november_date(25)],
            f"{tmp_path}/{subdir}",
        )
        assert (
            forecast_log_df.dtypes[:7]
            == make_dataframe(spark, [], schemas.FORECASTS).dtypes
        )
        return [
            to_sorted_rows(df.drop("issued_at")) for df in (forecast_log_df, *other_dfs)
        ]

    depleting_df = panel(spark, series(10, [2, 1, 0], avg_sales_last7=1))
    assert [len(rows) for rows in run_and_collect(depleting_df, "rerun")] == [2, 2, 2]
    corrected_df = depleting_df.withColumn("dailyboh", F.lit(90.0))
    fresh_outputs = run_and_collect(corrected_df, "fresh")
    assert [len(rows) for rows in fresh_outputs] == [2, 0, 0]
    assert run_and_collect(corrected_df, "rerun") == fresh_outputs


def test_better_model_is_promoted_once_and_can_be_rolled_back(
    spark, month, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, str(tmp_path))
    splits = build_labelled_splits(prepare_panel(month))
    mislabelled_splits = splits._replace(
        train=splits.train.withColumn("days_to_oos", F.lit(25))
    )
    registry.train("poor", month, mislabelled_splits, SMALL_BOOSTING_SETTINGS)
    registry.put_into_service("poor")
    feed_df = make_dataframe(
        spark, [make_message(1, 0, sku=2, day=31, boh=1)], schemas.FEED
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(registry, "put_into_service", stop)
        promote_if_better(registry, month, feed_df)
    (tmp_path / "switches/switch=1").write_text('{"version": "unt')
    assert registry.in_service() == "poor"

    evaluation_df = promote_if_better(registry, month, feed_df)
    assert registry.served() == ["poor", "until-2024-12-01"]
    assert_same_rows(
        evaluation_df.select("served_pred"), evaluation_df.select("challenger_pred")
    )
    assert [
        registry.load(version).overrides.count() for version in registry.served()
    ] == [1, 0]

    registry.put_into_service("poor")
    rerun_df = promote_if_better(registry, month, feed_df)
    assert to_sorted_rows(rerun_df.select("promoted", "served_pred").distinct()) == [
        (True, 25.0)
    ]
    assert registry.decisions.read().count() == 1
    with pytest.raises(IncompleteOutputError):
        registry.put_into_service("never trained")
