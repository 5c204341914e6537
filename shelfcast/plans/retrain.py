"""Sliding-window retraining and run history.

The output folder contains ``history`` and, for each new run, ``runs/<run_id>`` with its ``model``
and ``always_zero`` lists.
"""

from dataclasses import replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import BoostingSettings, PanelSettings
from shelfcast.errors import NotEnoughTrainingDataError
from shelfcast.functions.predictions import absolute_error
from shelfcast.model.boosting import fit_model
from shelfcast.model.datasets import build_labelled_splits
from shelfcast.model.runs import run_record, summarise_training
from shelfcast.operators.labels import series_status
from shelfcast.operators.snapshots import merged_snapshots, has_snapshot_key
from shelfcast.operators.splits import prepare_snapshots
from shelfcast.sources.manifests import save_always_zero
from shelfcast.sources.storage import materialize
from shelfcast.sources.versioned import AppendTable

WINDOW_DAYS = 30
HOLDOUT_DAYS = 5


class TrainingWindow(NamedTuple):
    """A training window's snapshots, end date, and settings that hold out its last days."""

    snapshots: DataFrame
    end: date
    settings: PanelSettings


def get_latest_training_window(
    panel: DataFrame, feed: DataFrame, settings: PanelSettings
) -> TrainingWindow:
    """Return the window ending on the latest date in either table, with corrections applied."""
    days = panel.select("daydate").union(
        feed.filter(has_snapshot_key()).select("daydate")
    )
    end_date = days.agg(F.max("daydate")).first()[0]
    if end_date is None:
        raise NotEnoughTrainingDataError("There are no snapshots to retrain on")
    in_window = F.col("daydate") > end_date - timedelta(days=WINDOW_DAYS)
    settings = replace(settings, cutoff=end_date - timedelta(days=HOLDOUT_DAYS))
    return TrainingWindow(
        merged_snapshots(panel, feed).filter(in_window), end_date, settings
    )


def retrain_on_latest_window(
    panel: DataFrame,
    feed: DataFrame,
    previous_runs: DataFrame,
    output_folder: str,
    settings: PanelSettings = PanelSettings(),
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train on the window ending on the latest date and return its run record.

    Labels and features use only data within the window, and its last days are held out. The
    record's ``baseline_mae`` is the hold-out MAE of always predicting the mean training label. The
    record is written last, and a window that already has one is not retrained.
    """
    spark = panel.sparkSession
    history = AppendTable(spark, f"{output_folder}/history", ["run_id"])
    history.append_new(previous_runs.withColumn("window_end", F.lit(None).cast("date")))

    snapshots, window_end, settings = get_latest_training_window(panel, feed, settings)
    is_current_window = F.col("window_end") == window_end
    last_run_id, already_trained = (
        history.read().agg(F.max("run_id"), F.bool_or(is_current_window)).first()
    )
    if already_trained:
        return history.read().filter(is_current_window)

    run_id = (last_run_id or 0) + 1
    run_folder = f"{output_folder}/runs/{run_id}"
    train, holdout = build_labelled_splits(
        prepare_snapshots(snapshots, settings), settings
    )
    model = fit_model(train, boosting, panel=settings)
    model.save(spark, f"{run_folder}/model")
    status = materialize(series_status(snapshots, settings.series))
    save_always_zero(status, run_folder, settings.series)

    summary = summarise_training(train)
    record = run_record(spark, model, summary, model.score(holdout)).withColumns(
        {
            "run_id": F.lit(run_id).cast("bigint"),
            "window_end": F.lit(window_end),
            "cutoff": F.lit(settings.cutoff),
            "baseline_mae": holdout.agg(
                F.avg(absolute_error(F.lit(summary.mean_label)))
            ).scalar(),
        }
    )
    history.append(record)
    return history.read().filter(is_current_window)
