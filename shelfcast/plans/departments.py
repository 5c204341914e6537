"""Per-department model training.

Each department gets a folder ``department=<name>`` with its ``model``, ``run_record`` and
hold-out ``predictions``.
"""

from dataclasses import asdict
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.config import BoostingSettings, PanelSettings
from shelfcast.functions.values import normalized_department
from shelfcast.model.boosting import fit_model
from shelfcast.model.datasets import build_labelled_splits
from shelfcast.model.runs import TrainingSummary, run_record, training_figures
from shelfcast.operators.splits import prepare_labelled_rows
from shelfcast.plans.stages import run_stages
from shelfcast.sources.sinks import write_output


def train_department_models(
    panel: DataFrame,
    output_folder: str,
    settings: PanelSettings = PanelSettings(),
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit a separate model per department and return predictions for the labelled hold-out rows.

    Each fit runs as its own distributed job, so a large department does not cause a straggler task.
    A completed department is retrained only if its rows or the settings have changed.
    ``baseline_pred`` is the department's mean training label; it and ``pred`` are null for
    departments with no training data.
    """
    spark = panel.sparkSession
    prepared = prepare_labelled_rows(
        panel.withColumn("department", normalized_department()), settings
    )
    train, holdout = build_labelled_splits(prepared, settings, keep=["department"])
    summaries = {
        department: TrainingSummary(*stats)
        for department, *stats in train.groupBy("department")
        .agg(*training_figures())
        .collect()
    }
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
    checksums = dict(
        train.union(holdout).groupBy("department").agg(F.sum(row_hash)).collect()
    )

    def train_department(department: str) -> str:
        folder = f"{output_folder}/department={quote(department, safe='')}"
        summary = summaries[department]
        in_department = F.col("department") == department

        def fit_and_save() -> None:
            model = fit_model(train.filter(in_department), boosting, panel=settings)
            model.save(spark, f"{folder}/model")
            scored = _build_holdout_report(
                model.score(holdout.filter(in_department)),
                summary.rows,
                summary.mean_label,
            )
            predictions = write_output(scored, folder, "predictions")
            write_output(
                run_record(spark, model, summary, predictions), folder, "run_record"
            )

        inputs = {"rows": checksums[department], **asdict(settings), **asdict(boosting)}
        run_stages(spark, folder, inputs, {"train": fit_and_save})
        return f"{folder}/predictions"

    paths = run_concurrently(
        spark, [partial(train_department, name) for name in sorted(summaries)]
    )
    untrained = holdout.filter(~F.col("department").isin(list(summaries)))
    unscored = _build_holdout_report(
        untrained.withColumn("pred", F.lit(None).cast("double")), 0, None
    )
    return unscored.unionByName(spark.read.schema(unscored.schema).parquet(*paths))


def _build_holdout_report(
    scored: DataFrame, training_rows: int, mean_label: float | None
) -> DataFrame:
    return scored.select(
        "row_id",
        "department",
        F.lit(training_rows).cast("bigint").alias("training_rows"),
        "days_to_oos",
        "pred",
        F.lit(mean_label).cast("double").alias("baseline_pred"),
    )
