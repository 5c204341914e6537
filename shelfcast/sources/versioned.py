"""Versioned Parquet tables for jobs that must recover from an interruption at any point.

Each write goes to its own ``version=N`` directory and is visible only once its ``_commit.json``
exists. Readers never see a partial write, a retry overwrites an uncommitted directory, and the
cost of an update is proportional to the rows it changes. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import IncompleteOutputError
from shelfcast.functions.values import quoted
from shelfcast.sources import storage

# Tiered compaction: this many versions with the same write count are merged into one. This keeps
# both the number of versions to read and write amplification low, however long a job runs.
VERSIONS_PER_MERGE = 8
_VERSION_PREFIX = "version="
_BUCKET, _BUCKETS = "_bucket", 1024


@dataclass(frozen=True)
class Version:
    """A committed version that covers ``writes`` writes and supersedes those from ``first`` on."""

    number: int
    first: int
    writes: int
    schema: StructType


class VersionedTable:
    """A versioned table whose rows are identified by ``keys``.

    With ``cluster_by``, files are sorted by a hash bucket of those columns, so selective lookups
    can skip most of each file. Versions that this instance wrote and later compacted are deleted
    on its next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = partition_by
        self.cluster_by = list(cluster_by)
        self._own = storage.FolderTracker(spark)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.live_versions())

    def live_versions(self) -> list[Version]:
        """Return the committed versions that compaction has not superseded, oldest first."""
        versions = []
        for number in reversed(
            storage.list_numeric_suffixes(self.spark, self.path, _VERSION_PREFIX)
        ):
            if versions and number >= versions[-1].first:
                continue
            commit = storage.read_json_document(
                self.spark, f"{self._folder(number)}/_commit.json"
            )
            if commit:
                schema = StructType.fromJson(commit["schema"])
                versions.append(
                    Version(number, commit["first"], commit["writes"], schema)
                )
        return versions[::-1]

    def history(self, near: DataFrame) -> DataFrame:
        """Return current and superseded rows in the partitions and buckets of the keys in ``near``.

        Each row includes its ``_version``. To avoid a shuffle on read, rows with other keys are
        left for the caller to filter out.
        """
        return self._skip(self._stack(self.live_versions()), near).drop(_BUCKET)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on a subset of the keys.

        The semi-join, like any filter on the keys, is applied before versions are reconciled.
        """
        versions = self.live_versions()
        df = (
            self._stack(versions)
            if matching is None
            else self._match(self._stack(versions), matching)
        )
        return (self._current(df) if len(versions) > 1 else df).drop(
            "_version", _BUCKET
        )

    def compact(self) -> str:
        """Merge all versions into one and return its path, readable as a plain Parquet table."""
        return self._folder(self._merge(self.live_versions()).number)

    def _current(self, history_df: DataFrame) -> DataFrame:
        """Drop rows superseded by later versions. The base implementation keeps every row."""
        return history_df

    def _add(self, rows: DataFrame) -> DataFrame:
        """Write the next version and return its rows. Only the first version may commit empty."""
        versions = self.live_versions()
        self._own.keep_only(self._folder(v.number) for v in versions)
        if self.cluster_by:
            rows = rows.withColumn(_BUCKET, self._bucket())
        next_number = versions[-1].number + 1 if versions else 0
        version = Version(next_number, first=next_number, writes=1, schema=rows.schema)
        written_df = self._write(rows, version).drop(_BUCKET)
        if versions and written_df.isEmpty():
            return written_df
        self._commit(version)
        versions.append(version)
        merge_size = VERSIONS_PER_MERGE
        while (
            len(versions) >= merge_size
            and versions[-merge_size].writes <= versions[-1].writes
        ):
            versions[-merge_size:] = [self._merge(versions[-merge_size:])]
        return written_df

    def _merge(self, latest_versions: Sequence[Version]) -> Version:
        merged_df = self._current(self._stack(latest_versions)).drop("_version")
        writes = sum(v.writes for v in latest_versions)
        version = Version(
            latest_versions[-1].number + 1,
            latest_versions[0].first,
            writes,
            merged_df.schema,
        )
        self._write(merged_df, version)
        self._commit(version)
        return version

    def _write(self, rows: DataFrame, version: Version) -> DataFrame:
        partition_columns = [self.partition_by] if self.partition_by else []
        output_df = (
            rows.hint("rebalance", *partition_columns) if partition_columns else rows
        )
        if self.cluster_by:
            output_df = output_df.sortWithinPartitions(*partition_columns, _BUCKET)
        (
            output_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_columns)
            .parquet(self._folder(version.number))
        )
        self._own.add([self._folder(version.number)])
        return self._load(version)

    def _commit(self, version: Version) -> None:
        commit = vars(version) | {"schema": version.schema.jsonValue()}
        storage.write_document(
            self.spark, f"{self._folder(version.number)}/_commit.json", commit
        )

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version_number}"

    def _bucket(self) -> Column:
        string_columns = (F.col(name).cast("string") for name in self.cluster_by)
        return F.pmod(F.xxhash64(*string_columns), F.lit(_BUCKETS)).cast("int")

    def _load(self, version: Version) -> DataFrame:
        df = self.spark.read.schema(version.schema).parquet(
            self._folder(version.number)
        )
        return df.selectExpr(*map(quoted, version.schema.names))

    def _stack(self, versions: Sequence[Version]) -> DataFrame:
        """Union the versions and add ``_version``. Columns missing from a version are null."""
        if not versions:
            raise IncompleteOutputError(
                f"No finished version of the table at {self.path}"
            )
        version_dfs = [
            self._load(v).withColumn("_version", F.lit(v.number)) for v in versions
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), version_dfs
        )

    def _skip(self, rows: DataFrame, matching: DataFrame) -> DataFrame:
        if self.partition_by in matching.columns:
            partitions = [
                row[0]
                for row in matching.select(self.partition_by).distinct().collect()
            ]
            rows = rows.filter(F.col(self.partition_by).isin(partitions))
        if self.cluster_by and set(self.cluster_by) <= set(matching.columns):
            buckets = matching.agg(F.collect_set(self._bucket())).first()[0]
            rows = rows.filter(
                f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        return rows

    def _match(self, rows: DataFrame, matching: DataFrame) -> DataFrame:
        # A struct join key lets Spark split skewed partitions; see ``operators.joins.join_lookup``.
        join_key = F.struct(*matching.columns)
        keys_df = matching.distinct().select(join_key.alias("_wanted"))
        return self._skip(rows, matching).join(
            keys_df, join_key == F.col("_wanted"), "left_semi"
        )


class AppendTable(VersionedTable):
    """An append-only versioned table."""

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows and return them as stored."""
        return self._add(rows)

    def append_new(self, rows: DataFrame, among: Column | None = None) -> DataFrame:
        """Append the rows whose key is not in the table yet, and return them.

        ``rows`` must be unique by key. ``among`` is a predicate that avoids a full table scan; it
        must hold for every existing row that shares a key with ``rows``.
        """
        if self.exists():
            existing_df = self.read() if among is None else self.read().filter(among)
            columns = map(quoted, rows.columns)
            rows = rows.join(
                existing_df.select(*self.keys), self.keys, "left_anti"
            ).selectExpr(*columns)
        return self._add(rows)


class UpsertTable(VersionedTable):
    """A versioned table in which a write replaces all existing rows for the keys it contains.

    A key can have multiple rows, such as the alerts of one series, but the number must be bounded.
    """

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert the rows by key and return them as stored."""
        return self._add(rows)

    def upsert_changed(self, rows: DataFrame) -> DataFrame:
        """Upsert only new or changed rows. Requires one row per key."""
        return self._add(rows.subtract(self.read()) if self.exists() else rows)

    def _current(self, history_df: DataFrame) -> DataFrame:
        latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
        return (
            history_df.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_newest")
        )
