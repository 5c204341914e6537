"""Feature selection and feature vector assembly."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from shelfcast.config import SNAPSHOT_KEYS
from shelfcast.errors import NotEnoughTrainingDataError
from shelfcast.functions.values import quoted
from shelfcast.sources.storage import materialize

LABEL_COL = "days_to_oos"
VECTOR_COL = "_vector"

CATEGORICAL_COLUMNS = ("itemsku",)
LEAKAGE_COLUMNS = ("daydate", "oos_date", LABEL_COL)
_METADATA_COLUMNS = ("row_id", "message_id", "source_id", "always_zero", "fold")

# MLlib's trees reject NaN. A sentinel below all real values lets one split isolate missing values.
MISSING_SENTINEL = -1e30

_ROWS_FOR_TWO_TASKS = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
_DOZEN = 12


def encoding_column(category: str) -> str:
    """Return the column name for a categorical feature's numeric encoding."""
    return f"{category}_encoding"


def evidence_column(category: str) -> str:
    """Return the column name for the number of training rows an encoding is based on."""
    return f"{category}_rows"


@dataclass(frozen=True)
class FeatureSet:
    """The numeric and categorical feature columns of a model."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = CATEGORICAL_COLUMNS

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in feature vector order."""
        return (*self.numeric, *self.categorical)

    def without(self, excluded: Collection[str]) -> "FeatureSet":
        """Return a copy with the excluded features removed."""
        return FeatureSet(
            tuple(name for name in self.numeric if name not in excluded),
            tuple(name for name in self.categorical if name not in excluded),
        )

    @property
    def encoded_columns(self) -> list[str]:
        """The names of the columns added by categorical encoding."""
        return [
            name_fn(name)
            for name in self.categorical
            for name_fn in (evidence_column, encoding_column)
        ]

    def values(self) -> Column:
        """Return the numeric and encoded categorical features as an array of non-null doubles."""
        input_cols = (*self.numeric, *map(encoding_column, self.categorical))
        value_exprs = (
            f"coalesce(nanvl(CAST({quoted(name)} AS DOUBLE), NULL), {MISSING_SENTINEL}D)"
            for name in input_cols
        )
        return F.expr(f"array({', '.join(value_exprs)})")

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the feature vector column, keeping rows with missing features."""
        return add_feature_vector(encoded_df, self.values(), len(self.names))


def add_feature_vector(rows: DataFrame, values: Column, size: int) -> DataFrame:
    """Add the feature vector column from an array of length ``size``."""
    # Unlike VectorAssembler's, these vectors are always dense, which trees read faster.
    vector = array_to_vector(values).alias(
        VECTOR_COL, metadata={"ml_attr": {"num_attrs": size}}
    )
    return rows.select("*", vector)


def select_features(
    schema: StructType, categorical: Sequence[str] = CATEGORICAL_COLUMNS
) -> FeatureSet:
    """Select the numeric and boolean columns in schema order, followed by the categorical ones.

    Excludes the label, columns that leak it, row metadata and other representations of the SKU.
    """
    excluded = {*LEAKAGE_COLUMNS, *_METADATA_COLUMNS, *categorical}
    numeric = tuple(
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in excluded
        and not field.name.startswith("itemsku")
    )
    return FeatureSet(numeric, tuple(categorical))


def stage_for_training(
    rows: DataFrame, row_count: int | None = None, fits: int = 1
) -> DataFrame:
    """Repartition the rows evenly and materialize them, since training scans them many times.

    ``fits`` is the number of concurrent fits. MLlib samples split thresholds per partition, so the
    partitioning is derived only from the data and ``fits``. This makes a fit independent of the
    cluster size and of the input's partitioning and order.
    """
    if row_count is None:
        row_count = rows.count()
    if not row_count:
        raise NotEnoughTrainingDataError("There are no training rows to fit a model on")
    num_partitions = _tasks_per_fit(row_count, fits)
    row_hash = F.xxhash64(
        *(name for name in (*SNAPSHOT_KEYS, "row_id") if name in rows.columns)
    )
    return materialize(
        rows.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)
    )


def _tasks_per_fit(row_count: int, fits: int) -> int:
    """Return the task count per fit. Count and size grow with the data, with size capped by memory.

    At every tree level, each task shuffles a full set of histograms regardless of its row count,
    so concurrent fits share the task budget of a single fit. Each level also waits for its last
    task, so larger counts are rounded to a multiple of 12, which many core counts divide evenly.
    """
    single_fit_tasks = 1 + math.ceil(math.sqrt(row_count / _ROWS_FOR_TWO_TASKS))
    min_tasks = max(2, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    num_tasks = max(min_tasks, math.ceil(single_fit_tasks / fits))
    return (
        num_tasks
        if num_tasks < _DOZEN
        else _DOZEN * max(num_tasks // _DOZEN, math.ceil(min_tasks / _DOZEN))
    )
