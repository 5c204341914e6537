"""Table exports for external consumers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import number
from shelfcast.model.features import LABEL_COL, select_features
from shelfcast.sources import storage
from shelfcast.sources.sinks import write_output

EXPORT_ORDER = ("itemsku", "daydate", "row_id")

# Spark pads part-file numbers to five digits. Beyond that, file names no longer sort numerically.
_MAX_SORTED_FILES = 100_000


def write_sorted_panel(panel: DataFrame, path: str) -> None:
    """Write Parquet files to a new folder, globally sorted by ``EXPORT_ORDER`` in file name order.

    Each task sorts and writes one range partition. The sort key ends with the unique ``row_id``, so
    even a single SKU can be spread over many partitions.
    """
    num_partitions = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        panel.repartitionByRange(min(num_partitions, _MAX_SORTED_FILES), *EXPORT_ORDER)
        .sortWithinPartitions(*EXPORT_ORDER)
        .write.option("maxRecordsPerFile", 0)
        .parquet(path)
    )


def read_sorted_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a sorted export and add a global 1-based ``sort_position`` without shuffling its rows."""
    df = spark.read.parquet(path).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    # The unpartitioned window runs over one row per file, so at most ``_MAX_SORTED_FILES`` rows.
    row_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    file_offsets = (
        df.groupBy("_file").count().select("_file", row_offset.alias("_before"))
    )
    return (
        df.join(F.broadcast(file_offsets), "_file")
        .withColumn("sort_position", F.col("_before") + F.col("_row") + 1)
        .drop("_file", "_row", "_before")
    )


def write_feature_matrix(train: DataFrame, folder: str) -> DataFrame:
    """Write the training rows' ``matrix`` and its ``feature_names.json``, and return the matrix.

    Numeric features form one array, in which missing values stay null.
    """
    features = select_features(train.schema)
    feature_array = F.array(*map(number, features.numeric)).alias("features")
    matrix = write_output(
        train.select("row_id", *features.categorical, feature_array, LABEL_COL),
        folder,
        "matrix",
    )
    feature_names = {
        "features": features.numeric,
        "categorical": features.categorical,
        "target": LABEL_COL,
    }
    storage.write_document(
        train.sparkSession, f"{folder}/feature_names.json", feature_names
    )
    return matrix
