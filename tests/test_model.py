"""Model tests on small synthetic datasets where stock falls by daily sales until it reaches 0."""

import json
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from shelfcast.config import BoostingSettings
from shelfcast.errors import (
    IncompleteOutputError,
    MissingColumnsError,
    NotEnoughTrainingDataError,
)
from shelfcast.model.boosting import StockoutModel, fit_model
from shelfcast.model.datasets import build_labelled_splits
from shelfcast.model.encoding import fit_target_encodings
from shelfcast.model.features import FeatureSet, select_features
from shelfcast.model.risk import predict_stockout_risk
from shelfcast.operators.splits import prepare_panel
from shelfcast.plans import departments
from shelfcast.plans.publish import publish_manifests
from shelfcast.sources.tables import create_small_dataframe
from shelfcast.streaming.scoring import RESPONSE_COLUMNS, serve_requests
from tests.builders import november_date, panel, make_depleting_series, series
from tests.comparison import assert_same_rows, to_sorted_rows

SMALL_BOOSTING_SETTINGS = BoostingSettings(
    trees=3, learning_rate=0.5, max_depth=3, min_leaf_rows=2
)


@pytest.fixture(scope="module")
def month(spark):
    return panel(spark, *make_depleting_series())


@pytest.fixture(scope="module")
def splits(month):
    return build_labelled_splits(prepare_panel(month))


@pytest.fixture(scope="module")
def model(splits):
    return fit_model(splits.train, SMALL_BOOSTING_SETTINGS)


@pytest.fixture(scope="module")
def saved(spark, model, month, tmp_path_factory):
    """Save the model and the always-zero manifests, and return their paths."""
    output_dir = tmp_path_factory.mktemp("saved")
    model.save(spark, f"{output_dir}/model")
    publish_manifests(month, str(output_dir))
    return f"{output_dir}/model", f"{output_dir}/always_zero"


def stop(*_, **__):
    raise InterruptedError


def test_features_are_selected_from_schema():
    schema = StructType()
    for name in (
        "row_id",
        "itemsku",
        "itemsku_old",
        "mdq",
        "days_to_oos",
        "fold",
        "storeid",
    ):
        schema.add(name, LongType())
    schema.add("note", StringType()).add("daydate", DateType()).add(
        "promo", BooleanType()
    )
    assert select_features(schema) == FeatureSet(
        ("mdq", "storeid", "promo"), ("itemsku",)
    )
    assert select_features(schema, ["storeid"]).names == ("mdq", "promo", "storeid")


def test_reloaded_model_gives_same_predictions(spark, model, saved, splits):
    reloaded_model = StockoutModel.load(spark, saved[0])
    assert (reloaded_model.features, reloaded_model.settings) == (
        model.features,
        model.settings,
    )
    assert to_sorted_rows(reloaded_model.score(splits.holdout)) == to_sorted_rows(
        model.score(splits.holdout)
    )


def test_training_target_encodings_exclude_own_series(spark):
    rows = [(1, 7, 8), (1, 7, 7), (2, 7, 3), (1, 8, 2)]
    train_df = create_small_dataframe(
        spark, rows, "storeid long, itemsku long, days_to_oos int"
    )
    encodings = fit_target_encodings(train_df, ["itemsku"])
    assert_same_rows(
        encodings.encode_training(train_df, ["storeid", "itemsku"])
        .drop("days_to_oos")
        .distinct(),
        [(1, 7, 1, 53 / 11), (2, 7, 2, 65 / 12), (1, 8, 0, 5.0)],
    )
    inference_df = encodings.encode(
        create_small_dataframe(spark, [("7",), ("9",), (None,)], "itemsku string")
    )
    assert_same_rows(inference_df, [("7", 3, 68 / 13), ("9", 0, 5.0), (None, 0, 5.0)])


@pytest.fixture(scope="module")
def assortment(spark):
    """Return 36,000 rows for 1,200 SKUs in 30 stores, with a label that depends only on the SKU."""
    return spark.range(36_000).selectExpr(
        "id AS row_id",
        "id % 1200 AS itemsku",
        "id DIV 1200 AS storeid",
        "pmod(xxhash64(id), 5000) AS mdq",
        "CAST(pmod(xxhash64(id % 1200, 1), 21) AS INT) AS days_to_oos",
    )


def test_fit_is_independent_of_parallelism_and_partitioning(assortment, monkeypatch):
    train_df = assortment.withColumn(
        "days_to_oos", F.expr("days_to_oos + CAST(mdq / 300 AS INT)")
    )

    def fit_and_predict(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        fitted_model = fit_model(
            train_df.repartition(parallelism), SMALL_BOOSTING_SETTINGS
        )
        return fitted_model.score(train_df.filter("storeid < 3")).select(
            "row_id", "pred"
        )

    assert_same_rows(fit_and_predict(2), fit_and_predict(8))


def test_fit_accepts_single_row(splits):
    single_row_df = splits.train.filter(
        (F.col("itemsku") == 10) & (F.col("days_to_oos") == 4)
    )
    scored_df = fit_model(single_row_df, SMALL_BOOSTING_SETTINGS).score(splits.holdout)
    assert to_sorted_rows(scored_df.select("pred").distinct()) == [(4.0,)]


def test_invalid_inputs_raise_clear_errors(spark, model, splits, tmp_path):
    with pytest.raises(MissingColumnsError, match="mdq, boh_std_7"):
        model.score(splits.holdout.drop("boh_std_7", "mdq"))
    with pytest.raises(NotEnoughTrainingDataError):
        fit_model(splits.train.limit(0), SMALL_BOOSTING_SETTINGS)
    with pytest.raises(IncompleteOutputError):
        StockoutModel.load(spark, str(tmp_path))


def test_future_rows_do_not_leak_into_stockout_risk(month):
    is_future = F.col("daydate") > november_date(25)
    modified_df = month.withColumn(
        "dailyboh", F.when(is_future, 0.0).otherwise(F.col("dailyboh"))
    )
    assert_same_rows(
        predict_stockout_risk(modified_df.repartition(3)), predict_stockout_risk(month)
    )


def test_rerun_trains_only_unfinished_departments(spark, tmp_path, monkeypatch):
    panel_df = panel(
        spark, *make_depleting_series(), series(999, [2, 0], start=27, department="new")
    )
    attempted_departments = []

    def flaky_fit(train_df, settings, panel):
        attempted_departments.append(train_df.first().department)
        if (
            attempted_departments.count("ice/cold") == 1
            and train_df.first().department == "ice/cold"
        ):
            raise InterruptedError
        return fit_model(train_df, settings, panel=panel)

    monkeypatch.setattr(departments, "fit_model", flaky_fit)
    with pytest.raises(InterruptedError):
        departments.train_department_models(
            panel_df, str(tmp_path), boosting=SMALL_BOOSTING_SETTINGS
        )
    result_df = departments.train_department_models(
        panel_df, str(tmp_path), boosting=SMALL_BOOSTING_SETTINGS
    )

    assert sorted(attempted_departments) == ["dairy", "ice/cold", "ice/cold"]
    assert len(list(tmp_path.glob("*/run_record"))) == 2
    status_df = result_df.select(
        "department", F.col("training_rows") > 0, F.isnotnull("pred")
    ).distinct()
    assert to_sorted_rows(status_df) == [
        ("dairy", True, True),
        ("ice/cold", True, True),
        ("new", False, False),
    ]


def test_department_with_new_holdout_rows_is_rescored(month, tmp_path):
    def train_and_score(df, subdir):
        return departments.train_department_models(
            df, f"{tmp_path}/{subdir}", boosting=SMALL_BOOSTING_SETTINGS
        )

    dairy_df = month.filter("itemsku % 2 = 1")
    initial_count = train_and_score(
        dairy_df.filter("daydate <> '2024-11-27' OR dailyboh = 0"), "rerun"
    ).count()
    fresh_rows = to_sorted_rows(train_and_score(dairy_df, "fresh"))
    assert (
        to_sorted_rows(train_and_score(dairy_df, "rerun")) == fresh_rows
        and len(fresh_rows) > initial_count
    )
