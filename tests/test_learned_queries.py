"""Tests for queries that fit a model: exact columns against SQL, predictions against baselines.

Training all 500 trees takes minutes, so it requires ``--full-models``. By default, the same
checks run with fewer trees; one full fit is covered by the model tests.
"""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shelfcast.config import BoostingSettings
from shelfcast.queries import planning, streams
from shelfcast.sources.schemas import RAW_FEATURES
from tests.comparison import assert_same_rows, compute_ground_truth

NUMERIC_FEATURES = [
    *RAW_FEATURES,
    "is_holiday",
    "boh_mean_3",
    "boh_std_3",
    "boh_mean_7",
    "boh_std_7",
]


@pytest.fixture(scope="module")
def boosting(request):
    return (
        BoostingSettings()
        if request.config.option.full_models
        else BoostingSettings(trees=8)
    )


@pytest.fixture(scope="module")
def month(medium_dir):
    """Return the split sizes and the errors of a baseline that predicts the mean training label."""
    return compute_ground_truth(medium_dir, "split_figures").to_pandas().iloc[0]


def mae(pdf: pd.DataFrame, prediction_col: str = "pred") -> float:
    assert np.isfinite(pdf[prediction_col]).all()
    return (pdf[prediction_col] - pdf.days_to_oos).abs().mean()


def assert_predictions_increase_with_cover(result_df, inputs):
    """Assert predictions rise with ``cover`` (0 if overridden) and other columns match ``inputs``."""
    assert_same_rows(result_df.drop("pred_days_to_oos"), inputs.drop_columns("cover"))
    join_keys = result_df.columns[:3]
    scored_pdf = result_df.where("overridden IS NOT NULL").toPandas()
    joined_pdf = scored_pdf.merge(inputs.select([*join_keys, "cover"]).to_pandas())
    assert len(joined_pdf) == len(scored_pdf)
    assert (joined_pdf.pred_days_to_oos >= 0).all()
    assert (joined_pdf[joined_pdf.overridden].pred_days_to_oos == 0).all()
    predictions_pdf = joined_pdf[~joined_pdf.overridden][
        ["pred_days_to_oos", "cover"]
    ].dropna()
    assert predictions_pdf.rank().corr().iloc[0, 1] > 0.3


def test_batch_forecast_daily(spark, medium_dir):
    result_df = planning.batch_forecast_daily(spark, medium_dir)
    assert_predictions_increase_with_cover(
        result_df, compute_ground_truth(medium_dir, "new_day_inputs")
    )


def test_daily_risk_dates(spark, medium_dir):
    result_df = planning.daily_risk_dates(spark, medium_dir)
    assert_predictions_increase_with_cover(
        result_df.drop("risk_date"),
        compute_ground_truth(medium_dir, "latest_row_inputs"),
    )
    assert result_df.where(
        "NOT datediff(risk_date, daydate) <=> pred_days_to_oos"
    ).isEmpty()


def test_stream_score_requests(spark, medium_dir):
    result_df = streams.stream_score_requests(spark, medium_dir)
    assert_predictions_increase_with_cover(
        result_df, compute_ground_truth(medium_dir, "request_inputs")
    )


def test_forecast_alert_monitor_cycle(spark, medium_dir, month):
    result_df = planning.forecast_alert_monitor_cycle(spark, medium_dir)
    expected = compute_ground_truth(medium_dir, "new_day_outcomes")
    assert_same_rows(result_df.select(*expected.column_names), expected)
    result_pdf = result_df.toPandas().rename(columns={"actual": "days_to_oos"})
    assert result_pdf.forecast_id.is_unique
    assert (
        result_pdf.alert == (result_pdf.overridden | (result_pdf.pred.round() <= 3))
    ).all()
    for _, week_pdf in result_pdf.groupby("week_start"):
        assert np.allclose(week_pdf.week_mae, mae(week_pdf), equal_nan=True)
    assert mae(result_pdf) < 0.9 * mae(result_pdf.assign(pred=month.mean_label))
