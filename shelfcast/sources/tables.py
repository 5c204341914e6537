"""Input table readers and general DataFrame helpers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.errors import MissingColumnsError
from shelfcast.functions.values import quoted


@dataclass
class Tables:
    """Input tables stored in one folder, each as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path to the given table."""
        return f"{self.folder}/{table_name}.parquet"

    @cached_property
    def inventory(self) -> DataFrame:
        """The monthly inventory export. For a snapshot key, a higher ``row_id`` is more recent."""
        return self.spark.read.parquet(self.path("inventory_daily"))

    @cached_property
    def feed(self) -> DataFrame:
        """Incremental snapshots sent after the export: new days, backfills and corrections."""
        return self.spark.read.parquet(self.path("inventory_feed"))

    @cached_property
    def export_lines(self) -> DataFrame:
        """The unparsed lines of the stores' CSV files."""
        return self.spark.read.parquet(self.path("export_lines"))

    @cached_property
    def forecasts(self) -> DataFrame:
        """The raw forecasts issued by deployed models."""
        return self.spark.read.parquet(self.path("forecast_log"))

    @cached_property
    def manifests(self) -> DataFrame:
        """The saved per-store manifests of always-zero SKUs."""
        return self.spark.read.parquet(self.path("oos_manifests"))

    @cached_property
    def runs(self) -> DataFrame:
        """Metadata for previous training runs."""
        return self.spark.read.parquet(self.path("model_runs"))


def require_columns(
    columns: Iterable[str], required_cols: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns (case-insensitive)."""
    available_cols = {name.lower() for name in columns}
    missing_cols = [
        name
        for name in dict.fromkeys(required_cols)
        if name.lower() not in available_cols
    ]
    if missing_cols:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing_cols)}"
        )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows (e.g. run metrics) via Arrow, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
