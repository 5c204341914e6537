"""Merging a feed batch shuffles only the existing rows that it may update."""

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import joins
from shelfcast.plans.merge import InventoryStore
from shelfcast.sources import schemas
from tests.builders import make_dataframe, make_message
from tests.comparison import to_sorted_rows

SKU_COUNT = 30_000


def merge_into_large_partition(spark, store_dir):
    """Run and verify a merge where SKUs 0 to 9 are duplicated, 20 is updated and -1 is inserted."""
    export_df = spark.range(SKU_COUNT + 10).selectExpr(
        "id AS row_id",
        f"id % {SKU_COUNT} AS itemsku",
        "DATE '2024-11-26' AS daydate",
        "IF(itemsku = 3, NULL, 1L) AS storeid",
        "5D AS dailyboh",
    )
    store = InventoryStore(spark, str(store_dir))
    store.initialise(export_df)
    store.apply(
        make_dataframe(
            spark,
            [make_message(1, 2, 20, 26, 0), make_message(2, 2, -1, 26, 7)],
            schemas.FEED,
        )
    )
    store.apply(make_dataframe(spark, [make_message(3, 1, 20, 26, 9)], schemas.FEED))

    expected = {
        sku: (sku + SKU_COUNT * (sku < 10), 5.0, "kept") for sku in range(SKU_COUNT)
    }
    expected |= {20: (1, 0.0, "updated"), -1: (2, 7.0, "inserted")}
    merged_df = store.table.read().select("itemsku", "source_id", "dailyboh", "action")
    assert to_sorted_rows(merged_df) == [
        (sku, *row) for sku, row in sorted(expected.items())
    ]


def test_unchanged_rows_in_large_partition_skip_shuffle(spark, tmp_path):
    merge_into_large_partition(spark, tmp_path)
    files = tmp_path.glob("inventory/version=1/*/part-*")
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [
        2,
        SKU_COUNT - 1,
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_saturated_key_filter_does_not_affect_merge_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    merge_into_large_partition(spark, tmp_path)
