"""Labelled datasets that are reused across training and evaluation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import PanelSettings
from shelfcast.operators.splits import HOLDOUT, TRAIN, assign_splits, evaluable_rows
from shelfcast.sources.sinks import write_intermediate_table


class LabelledSplits(NamedTuple):
    """The labelled rows of the training and hold-out splits."""

    train: DataFrame
    holdout: DataFrame


def drop_text_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop text columns, which no model reads and which can dominate the row size."""
    keep_columns = {"storeid", "itemsku", *keep}
    return df.drop(
        *(
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name not in keep_columns
        )
    )


def build_labelled_splits(
    panel_df: DataFrame,
    settings: PanelSettings = PanelSettings(),
    keep: Sequence[str] = (),
) -> LabelledSplits:
    """Materialize a prepared panel's labelled rows in an intermediate table and return the splits.

    Text columns are dropped, except for the store and item keys and those in ``keep``.
    """
    labelled_df = assign_splits(
        evaluable_rows(drop_text_columns(panel_df, keep)), settings
    )
    materialized_df = write_intermediate_table(labelled_df, "labelled")
    return LabelledSplits(
        *(
            materialized_df.filter(F.col("split") == split).drop("split")
            for split in (TRAIN, HOLDOUT)
        )
    )
