"""Scoring and refitting from a saved run, to verify that it is self-contained.

Neither job accepts settings. The series key, calendar, features, model settings and seed are all
read from the run, and a missing value raises an error.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.model.boosting import StockoutModel, fit_model, read_model_config
from shelfcast.operators.calendar import ensure_day_of_week
from shelfcast.operators.splits import HOLDOUT, TRAIN, is_holdout_row, prepare_panel
from shelfcast.plans.preprocess import PreparedMonth
from shelfcast.plans.train import model_path, save_run
from shelfcast.sources.sinks import write_output

log = logging.getLogger(__name__)


def score_from_run(run_folder: str, panel: DataFrame, output_folder: str) -> DataFrame:
    """Rebuild features for the rows after the run's cut-off and write their ``predictions``."""
    model = StockoutModel.load(panel.sparkSession, model_path(run_folder))
    prepared = prepare_panel(ensure_day_of_week(panel), model.panel)
    scored = model.score(prepared.filter(is_holdout_row(model.panel)))
    return write_output(scored, output_folder, "predictions")


def refit_run(run_folder: str, panel: DataFrame, output_folder: str) -> DataFrame:
    """Refit the run's model from scratch and save it as a new run with hold-out ``predictions``."""
    if output_folder.rstrip("/") == run_folder.rstrip("/"):
        raise InputError("The new run needs a folder of its own")
    model_config = read_model_config(panel.sparkSession, model_path(run_folder))
    month = PreparedMonth(panel.sparkSession, output_folder)
    month.write_splits(panel, model_config.panel)
    model = fit_model(month.read(TRAIN), *model_config)
    save_run(model, month.read(TRAIN), month.read(HOLDOUT), output_folder)
    return write_output(model.score(month.read(HOLDOUT)), output_folder, "predictions")


def check_reproducibility(
    run_folder: str,
    panel: DataFrame,
    original_predictions: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Compare the original predictions with those of the reloaded and refitted models.

    Returns the rebuilt hold-out rows with ``pred``, ``reloaded_pred`` and ``refit_pred``, joined on
    ``row_id``. The mean and max absolute differences from ``pred`` are written to ``differences``.
    """
    reloaded = score_from_run(run_folder, panel, f"{output_folder}/reloaded")
    refitted = refit_run(run_folder, panel, f"{output_folder}/refitted")
    comparison = (
        reloaded.withColumnRenamed("pred", "reloaded_pred")
        .join(original_predictions.select("row_id", "pred"), "row_id")
        .join(refitted.select("row_id", F.col("pred").alias("refit_pred")), "row_id")
    )
    differences = comparison.agg(
        *(
            agg_func(F.abs(F.col(f"{name}_pred") - F.col("pred"))).alias(
                f"{name}_{agg_func.__name__}"
            )
            for name in ("reloaded", "refit")
            for agg_func in (F.mean, F.max)
        )
    )
    log.info(
        "Differences: %s",
        write_output(differences, output_folder, "differences").first(),
    )
    return comparison
