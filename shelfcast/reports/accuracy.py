"""Accuracy metrics for issued forecasts.

Functions that take ``evaluable`` expect the output of ``evaluable_forecasts``. Errors are computed
from the raw prediction unless stated otherwise.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS, SNAPSHOT_KEYS, TRAINING_CUTOFF, PanelSettings
from shelfcast.functions.dates import week_start
from shelfcast.functions.predictions import absolute_error, rounded_prediction
from shelfcast.functions.stock import days_of_cover
from shelfcast.functions.values import number
from shelfcast.operators import forecasts, labels
from shelfcast.operators.joins import flag_matching_keys
from shelfcast.operators.splits import HOLDOUT, TRAIN, assign_splits, evaluable_rows
from shelfcast.operators.statistics import describe_by_group
from shelfcast.reports.quality import get_date_bounds
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import create_small_dataframe

# Labels in a five-day hold-out range from 0 to 4, so this baseline's absolute error is at most 2.
CONSTANT_BASELINE_DAYS = 2
ALERT_HORIZONS = (1, 3, 7)


def compute_holdout_errors(
    evaluable: DataFrame, runs: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare each run's errors after the cut-off with its recorded MAE and a constant baseline."""
    errors = (
        evaluable.filter(F.col("daydate") > cutoff)
        .select(
            "run_id",
            absolute_error().alias("model"),
            absolute_error(F.lit(CONSTANT_BASELINE_DAYS)).alias("constant"),
        )
        .unpivot("run_id", None, "predictor", "error")
    )

    def get_metric(predictor: str, metric: str) -> Column:
        return F.max(F.when(F.col("predictor") == predictor, F.col(metric)))

    metrics = (
        describe_by_group(errors, ["run_id", "predictor"], "error", {"median": 0.5})
        .groupBy("run_id")
        .agg(
            get_metric("model", "n").alias("forecasts"),
            get_metric("model", "mean").alias("mae"),
            get_metric("model", "median").alias("medae"),
            get_metric("constant", "mean").alias("constant_mae"),
        )
    )
    recorded_metrics = runs.select(
        "run_id", number("holdout_mae").alias("recorded_mae")
    )
    return recorded_metrics.join(metrics, "run_id", "left").fillna({"forecasts": 0})


def compute_errors_by_sku(evaluable: DataFrame) -> DataFrame:
    """Compute MAE per run and SKU across all stores and dates."""
    return evaluable.groupBy("run_id", "itemsku").agg(
        F.count("*").alias("forecasts"),
        F.count_distinct("storeid").alias("stores"),
        F.avg(absolute_error()).alias("item_mae"),
    )


def compute_errors_by_horizon(evaluable: DataFrame) -> DataFrame:
    """Compute MAE and counts of late and early rounded predictions per run and actual horizon."""
    return evaluable.groupBy("run_id", "days_to_oos").agg(
        F.count("*").alias("forecasts"),
        F.avg("pred").alias("mean_pred"),
        F.avg(absolute_error()).alias("mae"),
        F.count_if(rounded_prediction() > F.col("days_to_oos")).alias("too_late"),
        F.count_if(rounded_prediction() < F.col("days_to_oos")).alias("too_early"),
    )


def compute_outcome_intervals(evaluable: DataFrame) -> DataFrame:
    """Compute percentiles of the actual days to stock-out per run and rounded prediction.

    ``earliest_days`` and ``latest_days`` are the 10th and 90th percentiles, forming an 80%
    interval. ``sooner_share`` is the fraction of stock-outs that occurred earlier than predicted.
    """
    # Labels are whole days within the period, so exact percentiles buffer few distinct values.
    percentiles = F.percentile("days_to_oos", [0.1, 0.5, 0.9])
    return evaluable.groupBy(
        "run_id", rounded_prediction().alias("pred_days_to_oos")
    ).agg(
        F.count("*").alias("forecasts"),
        percentiles[0].alias("earliest_days"),
        percentiles[1].alias("median_days"),
        percentiles[2].alias("latest_days"),
        F.avg((F.col("days_to_oos") < rounded_prediction()).cast("int")).alias(
            "sooner_share"
        ),
    )


def weekly_errors(evaluable: DataFrame) -> DataFrame:
    """Compute weekly MAE per run, with the previous week's MAE where available."""
    previous_week_window = (
        Window.partitionBy("run_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        evaluable.groupBy("run_id", week_start().alias("week_start"))
        .agg(
            F.count("*").alias("forecasts"),
            _deterministic_mean(absolute_error()).alias("mae"),
        )
        .withColumn("previous_mae", F.max("mae").over(previous_week_window))
    )


def _deterministic_mean(value: Column) -> Column:
    """Compute the mean using a decimal sum so that reruns give bit-identical results."""
    return F.sum(value.cast("decimal(28, 14)")).cast("double") / F.count(value)


def compare_runs(forecast_log: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute MAE and win counts for each pair of runs on the snapshots that both scored.

    Forecasts are deduplicated to one per run and snapshot before pairing, so the number of pairs
    per snapshot depends only on how many runs were active on that date.
    """
    scored = forecasts.with_outcomes(
        forecasts.drop_missing_predictions(forecast_log), panel
    )
    run_error = F.struct("run_id", absolute_error().alias("error"))
    run_pairs = (
        forecasts.latest_per_snapshot(scored, within=["run_id"])
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.sort_array(F.collect_list(run_error)).alias("runs"))
        .select("runs", F.posexplode("runs").alias("place", "a"))
        .select(
            "a",
            F.explode(F.slice("runs", F.col("place") + 2, F.size("runs"))).alias("b"),
        )
    )
    return run_pairs.groupBy(
        F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")
    ).agg(
        F.count("*").alias("snapshots"),
        F.avg("a.error").alias("mae_a"),
        F.avg("b.error").alias("mae_b"),
        F.count_if(F.col("a.error") < F.col("b.error")).alias("a_wins"),
        F.count_if(F.col("b.error") < F.col("a.error")).alias("b_wins"),
    )


def compute_override_impact(
    forecast_log: DataFrame, panel: DataFrame, manifest_series: DataFrame
) -> DataFrame:
    """Compute each run's MAE for raw predictions, rounded predictions and each override policy."""
    deduplicated = forecasts.deduplicate_forecasts(
        forecasts.drop_missing_predictions(forecast_log)
    )
    evaluable = evaluable_rows(
        labels.attach_labels(deduplicated, labels.series_status(panel))
    )

    def evaluate_policy(name: str, prediction: Column, is_overridden: Column) -> Column:
        return F.struct(
            F.lit(name).alias("policy"),
            F.count("*").alias("forecasts"),
            F.count_if(is_overridden).alias("overridden"),
            F.avg(absolute_error(F.when(is_overridden, 0).otherwise(prediction))).alias(
                "mae"
            ),
        )

    policy_metrics = F.array(
        evaluate_policy("raw", F.col("pred"), F.lit(False)),
        evaluate_policy("rounded", rounded_prediction(), F.lit(False)),
        evaluate_policy("always_zero", rounded_prediction(), F.col("always_zero")),
        evaluate_policy("ever_zero", rounded_prediction(), F.isnotnull("oos_date")),
        evaluate_policy("manifest", rounded_prediction(), F.col("listed")),
    )
    return (
        flag_matching_keys(evaluable, manifest_series, SERIES_KEYS, "listed")
        .groupBy("run_id")
        .agg(policy_metrics.alias("policies"))
        .select("run_id", F.inline("policies"))
    )


def compute_alert_metrics(
    forecast_log: DataFrame, panel: DataFrame, horizons: Sequence[int] = ALERT_HORIZONS
) -> DataFrame:
    """Compute the alert confusion matrix, precision and recall per run and horizon.

    A forecast is included only if the panel covers its entire horizon.
    """
    min_date, max_date = get_date_bounds(panel)
    forecasts_in_range = forecasts.drop_missing_predictions(forecast_log).filter(
        F.col("daydate").between(min_date, max_date)
    )
    observed_outcomes = (
        labels.attach_zero_days(
            forecasts.deduplicate_forecasts(forecasts_in_range), panel
        )
        .withColumn("days_to_zero", F.datediff(labels.next_zero_day(), "daydate"))
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .filter(F.date_add("daydate", "horizon") <= max_date)
    )
    has_alert = rounded_prediction() <= F.col("horizon")
    has_stockout = F.coalesce(F.col("days_to_zero") <= F.col("horizon"), F.lit(False))
    true_positives = F.count_if(has_alert & has_stockout)
    return observed_outcomes.groupBy("run_id", "horizon").agg(
        true_positives.alias("true_alerts"),
        F.count_if(has_alert & ~has_stockout).alias("false_alerts"),
        F.count_if(~has_alert & has_stockout).alias("missed"),
        F.count_if(~has_alert & ~has_stockout).alias("quiet"),
        F.try_divide(true_positives, F.count_if(has_alert)).alias("alert_precision"),
        F.try_divide(true_positives, F.count_if(has_stockout)).alias("alert_recall"),
    )


def compute_baseline_errors(
    labelled: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Compute errors per split for the mean-label, median-label and days-of-cover baselines."""
    row_counts = materialize(
        evaluable_rows(assign_splits(labelled, settings))
        .groupBy("split", "days_to_oos", days_of_cover().alias("cover"))
        .agg(F.count("*").alias("rows"))
    )
    # Labels are whole days within the period, so the exact median uses negligible memory.
    train = row_counts.filter(F.col("split") == TRAIN)
    mean_label = F.sum(F.col("days_to_oos") * F.col("rows")) / F.sum("rows")
    baselines = {
        "mean": train.agg(mean_label).scalar(),
        "median": train.agg(F.percentile("days_to_oos", 0.5, F.col("rows"))).scalar(),
        "days_of_cover": F.col("cover"),
    }
    errors = row_counts.select(
        "split",
        "rows",
        *(
            absolute_error(prediction).alias(name)
            for name, prediction in baselines.items()
        )
    ).unpivot(["split", "rows"], None, "baseline", "error")
    metrics = describe_by_group(
        errors, ["split", "baseline"], "error", {"medae": 0.5}, weight="rows"
    )

    split_baseline_pairs = [
        (split, name) for split in (TRAIN, HOLDOUT) for name in baselines
    ]
    return (
        create_small_dataframe(
            labelled.sparkSession, split_baseline_pairs, "split string, baseline string"
        )
        .join(metrics, ["split", "baseline"], "left")
        .select(
            "split",
            "baseline",
            F.zeroifnull("n").alias("scored_rows"),
            F.col("mean").alias("mae"),
            "medae",
        )
    )
