"""Writers for intermediate tables and for outputs overwritten in full or by daily partition."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.storage import list_names, generate_temp_path, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

# RFC 4180 with a header: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_intermediate_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared folder.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics.
    """
    return write_table(df, generate_temp_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``write_intermediate_table`` whose tables are deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: write_table(df, f"{folder}/{uuid.uuid4().hex[:12]}")


def write_output(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``table_name`` in a job's output folder and read it back.

    A rerun overwrites only this table, leaving the rest of the folder unchanged.
    """
    df.write.mode("overwrite").parquet(f"{folder}/{table_name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{table_name}")


def replace_days(
    df: DataFrame,
    path: str,
    day: str = "daydate",
    file_format: str = "parquet",
    days: Sequence[date] = (),
) -> DataFrame:
    """Write ``df`` using dynamic partition overwrite on ``day`` and return the full table.

    Partitions listed in ``days`` are overwritten even if ``df`` has no rows for them. Other
    partitions absent from ``df`` are unchanged. Rebalancing produces a few evenly sized files per
    partition and splits large partitions across tasks.
    """
    spark = df.sparkSession
    options = CSV_OPTIONS if file_format == "csv" else {}
    previous_files = {
        folder: list_names(spark, folder)
        for folder in (f"{path}/{day}={d}" for d in days)
    }
    (
        df.hint("rebalance", day)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy(day)
        .save(path, file_format)
    )
    for folder, files in previous_files.items():
        # Each write generates new file names, so unchanged names mean the partition got no rows.
        if files and files == list_names(spark, folder):
            df.drop(day).limit(0).write.save(
                folder, file_format, "overwrite", **options
            )
    stored_df = spark.read.load(path, file_format, df.schema, **options)
    return stored_df.select(*df.columns)
