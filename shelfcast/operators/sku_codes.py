"""A dictionary of dense SKU codes, kept as a table because it grows with the assortment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import PanelSettings
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ranking import add_running_totals
from shelfcast.operators.splits import is_holdout_row, is_training_row


def build_sku_dictionary(
    labelled_df: DataFrame, settings: PanelSettings = PanelSettings()
) -> DataFrame:
    """Return each SKU's ``sku_code`` and its training and hold-out row counts.

    SKUs with training rows are numbered from 0 in ascending order. SKUs unseen in training get a
    null code.
    """
    counts_df = labelled_df.groupBy("itemsku").agg(
        F.count_if(is_training_row(settings)).alias("training_rows"),
        F.count_if(is_holdout_row(settings)).alias("holdout_rows"),
    )
    in_training = F.col("training_rows") > 0
    indexed_df = add_running_totals(
        counts_df.withColumn("seen", in_training.cast("int")), [], ["itemsku"], ["seen"]
    )
    sku_code = F.when(in_training, F.col("seen_so_far") - 1)
    return indexed_df.select(
        "itemsku", sku_code.alias("sku_code"), "training_rows", "holdout_rows"
    )


def encode_skus(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add ``sku_code`` to each row. The code is null for SKUs unseen in training."""
    return join_lookup(df, dictionary_df.select("itemsku", "sku_code"), ["itemsku"])
