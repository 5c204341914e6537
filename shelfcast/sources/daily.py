"""A versioned Parquet table with atomic overwrites of daily partitions.

Each write creates a ``version=N`` folder whose ``_commit.json`` maps every partition to the version
that contains it. Unchanged partitions are never rewritten, and reads require no shuffle.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.errors import IncompleteOutputError
from shelfcast.functions.values import quoted
from shelfcast.sources import storage

_VERSION_PREFIX = "version="
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 40
_SMALL_FILE_ROWS = 10_000


class DailyTable:
    """A table partitioned by ``daydate``. Concurrent writers are not supported.

    Superseded partitions written by this instance are deleted on its next write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._own = storage.FolderTracker(spark)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._last_commit() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version. Filters on ``daydate`` use partition pruning."""
        commit = self._last_commit()
        if commit is None:
            raise IncompleteOutputError(
                f"No finished version of the table at {self.path}"
            )
        schema = StructType.fromJson(commit["schema"])

        def read_version(version: int) -> DataFrame:
            folder = self._folder(version)
            partition_paths = [
                f"{folder}/{day}"
                for day, day_version in commit["days"].items()
                if day_version == version
            ]
            return (
                self.spark.read.schema(schema)
                .option("basePath", folder)
                .parquet(*partition_paths)
            )

        versions = sorted({commit["version"], *commit["days"].values()})
        df = reduce(DataFrame.unionByName, map(read_version, versions))
        return df.selectExpr(*map(quoted, schema.names))

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the given days from the latest committed version."""
        df = self.read()
        return df.filter(df.daydate.isin(list(days)))

    def has_small_files(self, days: Sequence[date]) -> bool:
        """Return whether the given days' files average few enough rows to warrant compaction."""
        partitions = {f"daydate={day}" for day in days}
        file_count = sum(
            path.split("/")[-2] in partitions for path in self.read().inputFiles()
        )
        return self.read_days(days).count() <= _SMALL_FILE_ROWS * file_count

    def replace_days(self, df: DataFrame, copied_df: DataFrame | None = None) -> None:
        """Atomically overwrite the daily partitions present in ``df`` or ``copied_df``.

        ``copied_df`` is read directly from files already partitioned by day, so it is not shuffled.
        """
        df = df.hint("rebalance", "daydate")
        if copied_df is not None:
            df = copied_df.unionByName(df, allowMissingColumns=True)
        last_commit = self._last_commit() or {"version": -1, "days": {}}
        self._own.keep_only(
            f"{self._folder(day_version)}/{day}"
            for day, day_version in last_commit["days"].items()
        )
        version = last_commit["version"] + 1
        folder = self._folder(version)
        with _enable_concurrent_partition_writers(self.spark):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("daydate")
                .parquet(folder)
            )
        written_partitions = [
            name for name in storage.list_names(self.spark, folder) if "=" in name
        ]
        self._own.add(f"{folder}/{day}" for day in written_partitions)
        partition_versions = last_commit["days"] | dict.fromkeys(
            written_partitions, version
        )
        commit = {
            "version": version,
            "days": partition_versions,
            "schema": df.schema.jsonValue(),
        }
        storage.write_document(self.spark, f"{folder}/_commit.json", commit)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _last_commit(self) -> dict | None:
        versions_desc = reversed(
            storage.list_numeric_suffixes(self.spark, self.path, _VERSION_PREFIX)
        )
        commit_paths = (
            f"{self._folder(version)}/_commit.json" for version in versions_desc
        )
        return next(
            filter(
                None,
                (storage.read_json_document(self.spark, path) for path in commit_paths),
            ),
            None,
        )


@contextmanager
def _enable_concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so tasks avoid sorting by day and spilling."""
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(previous_value) or _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)
