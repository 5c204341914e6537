"""Predict the probability of a first stock-out within a short horizon.

The main model's label requires a stock-out, so it never trains on items that stayed in stock.
This model trains on those items too.
"""

from datetime import timedelta

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import PanelSettings
from shelfcast.functions.stock import days_of_cover
from shelfcast.model.features import VECTOR_COL, select_features, stage_for_training
from shelfcast.operators.joins import flag_matching_keys
from shelfcast.operators.labels import zero_stock_rows
from shelfcast.operators.ranking import latest_per_group
from shelfcast.operators.splits import prepare_panel
from shelfcast.sources.storage import materialize

RISK_HORIZON_DAYS = 5

# Successive rows of a series share their outcome, so trees would use these to memorise series.
_IDENTIFIERS = (
    "itemsku",
    "storeid",
    "mproductid",
    "aisle",
    "section",
    "positionnumber",
)


def predict_stockout_risk(
    panel: DataFrame,
    settings: PanelSettings = PanelSettings(),
    horizon: int = RISK_HORIZON_DAYS,
) -> DataFrame:
    """Predict ``risk`` for each series with a row on the cut-off date and no stock-out by then.

    Rows after the cut-off are never read. A random forest is trained on rows that precede any
    stock-out in their series and whose full horizon had elapsed by the cut-off.
    """
    history_df = prepare_panel(
        panel.filter(F.col("daydate") <= settings.cutoff), settings
    )
    at_risk_df = history_df.filter("oos_date IS NULL OR days_to_oos > 0").withColumn(
        "days_of_cover", days_of_cover()
    )
    features = select_features(at_risk_df.schema).without(_IDENTIFIERS)

    horizon_elapsed = F.col("daydate") <= settings.cutoff - timedelta(days=horizon)
    is_scoring_row = (F.col("daydate") == settings.cutoff) & F.isnull("oos_date")
    label = F.when(F.col("days_to_oos") <= horizon, 1.0).otherwise(0.0)
    examples_df = materialize(
        features.assemble(at_risk_df.filter(horizon_elapsed | is_scoring_row)).select(
            *settings.series, "daydate", "row_id", VECTOR_COL, label.alias("label")
        )
    )
    # Each leaf predicts the mean of binary labels, so the regressor's output is a probability.
    model = RandomForestRegressor(
        featuresCol=VECTOR_COL, numTrees=30, maxDepth=6, minInstancesPerNode=20, seed=42
    ).fit(stage_for_training(examples_df.filter(horizon_elapsed)))

    scoring_df = latest_per_group(
        examples_df.filter(~horizon_elapsed), settings.series, ["row_id"]
    )
    return model.transform(scoring_df).select(
        *settings.series, F.col("prediction").alias("risk")
    )


def add_outcomes(
    risk_df: DataFrame,
    panel: DataFrame,
    settings: PanelSettings = PanelSettings(),
    horizon: int = RISK_HORIZON_DAYS,
) -> DataFrame:
    """Add ``ran_out``: whether the series had a stock-out within ``horizon`` days after the cut-off."""
    days_after_cutoff = F.datediff("daydate", F.lit(settings.cutoff))
    stockouts_df = zero_stock_rows(panel).filter(days_after_cutoff.between(1, horizon))
    return flag_matching_keys(risk_df, stockouts_df, settings.series, "ran_out")
