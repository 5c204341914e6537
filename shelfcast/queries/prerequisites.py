"""Upstream job outputs that several queries depend on."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import functions as F

from shelfcast.config import QUICK_BOOSTING, PanelSettings
from shelfcast.functions.values import quoted
from shelfcast.model.boosting import fit_model
from shelfcast.model.datasets import (
    LabelledSplits,
    drop_text_columns,
    build_labelled_splits,
)
from shelfcast.operators.splits import prepare_labelled_rows
from shelfcast.plans.preprocess import PreparedMonth
from shelfcast.sources.csv_export import CsvLayout, write_inventory_csv
from shelfcast.sources.storage import generate_temp_path, temporary_folder
from shelfcast.sources.tables import Tables

# Descriptions are free text, so fields written by ``export_as_csv`` can contain line breaks.
EXPORT_LAYOUT = CsvLayout(multiline=True)

# Multiline CSV is not splittable across tasks, so cap each file at roughly this size.
EXPORT_FILE_BYTES = 16 * 2**20
_BYTES_PER_FIELD = 8


@contextmanager
def export_as_csv(tables: Tables) -> Iterator[str]:
    """Yield the path of a temporary inventory CSV copy, in enough small files to use all cores."""
    panel = tables.inventory
    concatenated_text = F.concat_ws(
        "", *(quoted(name) for name, dtype in panel.dtypes if dtype == "string")
    )
    row_count, avg_text_bytes = panel.agg(
        F.count("*"), F.avg(F.octet_length(concatenated_text))
    ).first()
    row_bytes = _BYTES_PER_FIELD * len(panel.columns) + int(avg_text_bytes or 0)
    rows_per_core = row_count // tables.spark.sparkContext.defaultParallelism
    rows_per_file = min(rows_per_core, EXPORT_FILE_BYTES // row_bytes) + 1
    with temporary_folder(tables.spark, "export") as path:
        write_inventory_csv(panel, path, rows_per_file)
        yield path


def build_labelled_month(tables: Tables) -> LabelledSplits:
    """Build the month's labelled training and hold-out splits with all features."""
    return build_labelled_splits(prepare_labelled_rows(tables.inventory))


def write_prepared_month(
    tables: Tables, settings: PanelSettings = PanelSettings()
) -> PreparedMonth:
    """Write the month's training and hold-out tables, without their text columns."""
    prepared_month = PreparedMonth(
        tables.spark, generate_temp_path(tables.spark, "month")
    )
    prepared_month.write_splits(drop_text_columns(tables.inventory), settings)
    return prepared_month


def train_and_save_small_model(tables: Tables) -> str:
    """Fit a small ensemble on the month's full training set, save it and return its path."""
    path = generate_temp_path(tables.spark, "model")
    fit_model(build_labelled_month(tables).train, QUICK_BOOSTING).save(
        tables.spark, path
    )
    return path
