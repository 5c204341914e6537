"""File stream sources that read a landing directory or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.storage import generate_temp_path

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, for example for a backfill.

    A micro-batch reads whole files, so a table with too few files is first copied into smaller
    ones, preserving its contents and row order.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = generate_temp_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )
