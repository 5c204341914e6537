"""Target encoding: map each category to its smoothed mean label by joining a lookup table.

Ordering categories by their mean label is how trees find the best split of an unordered feature
under squared error. Precomputing it lets every value remain its own category regardless of
cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import IncompleteOutputError
from shelfcast.functions.values import quoted
from shelfcast.model.features import LABEL_COL, encoding_column, evidence_column
from shelfcast.operators.joins import join_lookup
from shelfcast.sources import storage
from shelfcast.sources.sinks import write_intermediate_table, write_output

# Smooth each category with this many pseudo-observations at the global label mean.
PRIOR_ROWS = 10

_SCHEMA = "feature string, value string, rows bigint, total bigint, encoding double"


@dataclass(frozen=True)
class CategoryEncodings:
    """A lookup of training ``rows``, label ``total`` and ``encoding`` by ``feature`` and ``value``.

    ``unseen`` is the fallback for other values: the global label mean, or None without training rows.
    """

    columns: tuple[str, ...]
    table: DataFrame
    unseen: float | None

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_encoding`` and its training row count ``<column>_rows`` (0 if unseen)."""
        for column in self.columns:
            joined_df = self._look_up(df, column)
            encoding = F.coalesce("_known.encoding", F.lit(self.unseen))
            df = _add(joined_df, column, F.zeroifnull("_known.rows"), encoding)
        return df

    def encode_training(
        self, train_df: DataFrame, series_keys: Sequence[str]
    ) -> DataFrame:
        """Encode the training rows like ``encode``, but leave out each row's own series.

        The rows of a series count down to the same stock-out, so including them leaks the target.
        Categories in the series key are encoded once per series and added in a single join.
        """
        df = train_df
        series_df = _label_stats_by_key(train_df, series_keys)
        for column in self.columns:
            if column in series_keys:
                series_df = self._encode_without_own(series_df, column)
            else:
                join_keys = [*series_keys, column]
                joined_df = join_lookup(
                    df, _label_stats_by_key(train_df, join_keys), join_keys
                )
                df = self._encode_without_own(joined_df, column).drop("_own")
        if set(series_keys).isdisjoint(self.columns):
            return df
        return join_lookup(df, series_df.drop("_own"), series_keys)

    def save(self, folder: str) -> None:
        """Save the encodings to ``folder``, overwriting any existing ones."""
        write_output(self.table, folder, "categories")
        metadata = {"columns": self.columns, "unseen": self.unseen}
        storage.write_document(
            self.table.sparkSession, f"{folder}/categories.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryEncodings":
        """Load encodings written by ``save``."""
        metadata = storage.read_json_document(spark, f"{folder}/categories.json")
        if not metadata:
            raise IncompleteOutputError(f"No finished category encodings at {folder}")
        table = spark.read.schema(_SCHEMA).parquet(f"{folder}/categories")
        return cls(tuple(metadata["columns"]), table, metadata["unseen"])

    def _encode_without_own(self, df: DataFrame, column: str) -> DataFrame:
        count, total = (
            F.col("_known")[field] - F.col("_own")[field] for field in ("rows", "total")
        )
        return _add(
            self._look_up(df, column),
            column,
            count,
            _smoothed_mean(count, total, self.unseen),
        )

    def _look_up(self, df: DataFrame, column: str) -> DataFrame:
        lookup_df = self.table.filter(F.col("feature") == column).select(
            F.col("value").alias("_value"),
            F.struct("rows", "total", "encoding").alias("_known"),
        )
        return join_lookup(
            df.withColumn("_value", _cast_to_string(column)), lookup_df, ["_value"]
        )


def fit_target_encodings(
    train_df: DataFrame, columns: Sequence[str]
) -> CategoryEncodings:
    """Compute the smoothed mean label for every value of ``columns``, including null."""
    global_mean = train_df.agg(F.avg(LABEL_COL)).first()[0]
    entries = F.array(
        *(
            F.struct(F.lit(column), _cast_to_string(column).alias("value"))
            for column in columns
        )
    )
    table = (
        train_df.select(
            LABEL_COL,
            F.inline(entries.cast("array<struct<feature: string, value: string>>")),
        )
        .groupBy("feature", "value")
        .agg(*_label_aggregates())
        .withColumn(
            "encoding", _smoothed_mean(F.col("rows"), F.col("total"), global_mean)
        )
    )
    return CategoryEncodings(
        tuple(columns), write_intermediate_table(table, "categories"), global_mean
    )


def _cast_to_string(column: str) -> Column:
    """Cast to string so that a value matches whether it arrives as a number or as text."""
    return F.col(quoted(column)).cast("string")


def _label_aggregates() -> list[Column]:
    return [F.count("*").alias("rows"), F.sum(LABEL_COL).alias("total")]


def _label_stats_by_key(train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return train_df.groupBy(*keys).agg(F.struct(*_label_aggregates()).alias("_own"))


def _smoothed_mean(count: Column, total: Column, prior_mean: float | None) -> Column:
    return (total + PRIOR_ROWS * F.lit(prior_mean).cast("double")) / (
        count + PRIOR_ROWS
    )


def _add(df: DataFrame, column: str, count: Column, encoding: Column) -> DataFrame:
    encoded_df = df.withColumns(
        {evidence_column(column): count, encoding_column(column): encoding}
    )
    return encoded_df.drop("_value", "_known")
