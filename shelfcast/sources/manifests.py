"""Storage of always-zero SKUs as a Parquet key table and per-store JSON manifests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS
from shelfcast.sources.sinks import write_output
from shelfcast.sources.storage import list_names

_OVERRIDES_TABLE_NAME = "always_zero_keys"


def build_manifests(
    status_df: DataFrame,
    series_keys: Sequence[str] = SERIES_KEYS,
    generated_on: date | None = None,
) -> DataFrame:
    """Build each store's manifest of always-zero SKUs, sorted numerically and cast to strings.

    ``status_df`` has one row per series and an ``always_zero`` column. Stores with no such SKUs
    get an empty list. If the SKU is the only series key, a single manifest is returned. Each SKU
    appears once per list, so its size is bounded by the store's SKU count, not its row count.
    """
    group_keys = [key for key in series_keys if key != "itemsku"]
    skus = F.sort_array(F.collect_list(F.when(F.col("always_zero"), F.col("itemsku"))))
    generation_date = F.lit(generated_on) if generated_on else F.current_date()
    return (
        status_df.groupBy(*group_keys)
        .agg(skus.cast("array<string>").alias("itemsku"))
        .select(
            *group_keys,
            generation_date.cast("string").alias("generated_on"),
            F.size("itemsku").cast("bigint").alias("sku_count"),
            "itemsku",
        )
    )


def get_manifests_path(folder: str) -> str:
    """Return the path to the manifests in a job's output folder."""
    return f"{folder}/always_zero"


def write_manifests(manifests: DataFrame, folder: str) -> None:
    """Write manifests as JSON Lines to ``get_manifests_path(folder)``, overwriting older ones."""
    manifests.write.mode("overwrite").json(get_manifests_path(folder))


def read_manifests(
    spark: SparkSession, path: str, series_keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Read manifests written by ``write_manifests`` with the same series keys.

    If the SKU is the only series key, the single manifest can also be a multiline JSON document.
    """
    key_fields = [f"{key} bigint" for key in series_keys if key != "itemsku"]
    fields = [
        *key_fields,
        "generated_on string",
        "sku_count bigint",
        "itemsku array<string>",
    ]
    return spark.read.json(
        path, ", ".join(fields), mode="FAILFAST", multiLine=not key_fields
    )


def explode_manifests(
    manifests: DataFrame, series_keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Explode manifests to one row per entry, keeping ``itemsku`` as the original string."""
    group_keys = [key for key in series_keys if key != "itemsku"]
    return manifests.select(*group_keys, F.explode("itemsku").alias("itemsku"))


def get_overrides_path(folder: str) -> str:
    """Return the path to the override key table in a job's output folder."""
    return f"{folder}/{_OVERRIDES_TABLE_NAME}"


def save_always_zero(
    status_df: DataFrame, folder: str, series_keys: Sequence[str] = SERIES_KEYS
) -> None:
    """Write the always-zero series in a materialized ``status_df`` as a key table and manifests.

    Scoring uses the key table, which is written and read without collecting per-store SKU lists.
    """
    write_output(
        status_df.filter("always_zero").select(*series_keys),
        folder,
        _OVERRIDES_TABLE_NAME,
    )
    write_manifests(build_manifests(status_df, series_keys), folder)


def read_overrides(
    spark: SparkSession, path: str, series_keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Read override keys from the Parquet table at ``path``, falling back to JSON manifests."""
    if any(name.endswith(".parquet") for name in list_names(spark, path)):
        return spark.read.parquet(path).select(*series_keys)
    return explode_manifests(read_manifests(spark, path, series_keys), series_keys)
