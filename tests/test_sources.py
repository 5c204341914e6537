"""Tests for CSV exports, SKU manifests, shared storage and versioned tables."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS
from shelfcast.errors import IncompleteOutputError
from shelfcast.operators.joins import exclude_matching_keys
from shelfcast.operators.labels import series_status, zero_stock_rows
from shelfcast.sources import manifests, schemas, storage, versioned
from shelfcast.sources.tables import create_small_dataframe
from shelfcast.sources.versioned import AppendTable, UpsertTable
from tests.builders import panel, series, write_parquet
from tests.comparison import assert_same_rows, to_sorted_rows


def test_pushed_down_filter_matches_negative_zero(spark, tmp_path):
    write_parquet(
        tmp_path / "rows.parquet", series(1, [-0.0, 3.0] * 50), schemas.INVENTORY
    )
    assert zero_stock_rows(spark.read.parquet(str(tmp_path))).count() == 50


def test_manifests_are_json_documents_in_numeric_order(spark, tmp_path):
    panel_df = panel(
        spark, series(10000000000, [0]), series(9, [0, 0]), series(9, [1], store=2)
    )
    manifests_df = manifests.build_manifests(
        series_status(panel_df), generated_on=date(2024, 12, 1)
    )
    manifests.write_manifests(manifests_df, str(tmp_path))

    manifests_dir = Path(manifests.get_manifests_path(str(tmp_path)))
    lines = [
        line
        for file in manifests_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    expected_date = "2024-12-01"
    assert [json.loads(line) for line in sorted(lines)] == [
        {
            "storeid": 1,
            "generated_on": expected_date,
            "sku_count": 2,
            "itemsku": ["9", "10000000000"],
        },
        {"storeid": 2, "generated_on": expected_date, "sku_count": 0, "itemsku": []},
    ]
    manifest_keys_df = manifests.explode_manifests(
        manifests.read_manifests(spark, str(manifests_dir))
    )
    for df in (
        panel_df,
        panel_df.withColumn("itemsku", F.col("itemsku").cast("string")),
    ):
        assert to_sorted_rows(
            exclude_matching_keys(df, manifest_keys_df, SERIES_KEYS).select("storeid")
        ) == [(2,)]


@pytest.mark.parametrize(
    ("key", "balance", "left"),
    [
        (SERIES_KEYS, 0, [(2, 9)]),
        (("itemsku",), 0, [(1, 9), (2, 9)]),
        (SERIES_KEYS, 1, None),
    ],
)
def test_overrides_table_and_manifests_contain_same_series(
    spark, tmp_path, key, balance, left
):
    panel_df = panel(
        spark, series(8, [balance]), series(9, [balance]), series(9, [1], store=2)
    )
    output_dir = str(tmp_path)
    manifests.save_always_zero(series_status(panel_df, key), output_dir, key)
    for path in (
        manifests.get_overrides_path(output_dir),
        manifests.get_manifests_path(output_dir),
    ):
        unmatched_df = exclude_matching_keys(
            panel_df, manifests.read_overrides(spark, path, key), key
        )
        assert_same_rows(
            unmatched_df.select(*SERIES_KEYS), left or panel_df.select(*SERIES_KEYS)
        )


def test_temp_paths_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.generate_temp_path(
        spark, "anything"
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key int, value string")


def test_upsert_replaces_all_rows_with_matching_keys(spark, pairs, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.upsert(pairs((1, "e"), (None, "f")))
    assert to_sorted_rows(table.read()) == [(None, "f"), (1, "e"), (2, "c")]
    lookup_keys_df = pairs((None, ""), (2, ""), (2, "")).select("key")
    assert to_sorted_rows(table.read(matching=lookup_keys_df)) == [
        (None, "f"),
        (2, "c"),
    ]


def test_uncommitted_version_is_ignored_then_overwritten(spark, pairs, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], partition_by="key")
    with pytest.raises(IncompleteOutputError):
        table.read()
    table.upsert(pairs((1, "a")))
    pairs((1, "half"), (5, "half")).write.partitionBy("key").parquet(
        f"{tmp_path}/version=1"
    )
    Path(tmp_path, "version=1", "_commit.json").write_text('{"full": fal')
    assert to_sorted_rows(table.read()) == [(1, "a")]
    table.upsert(pairs((2, "b")))
    assert to_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_upserting_unchanged_rows_creates_no_version(spark, pairs, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for _ in range(2):
        table.upsert_changed(pairs((1, "a"), (2, None)))
    assert len(table.live_versions()) == 1


def test_append_skips_existing_keys_and_allows_new_columns(spark, pairs, tmp_path):
    table = AppendTable(spark, str(tmp_path), ["key"])
    table.append_new(pairs((1, "a")))
    appended_df = table.append_new(
        pairs((1, "again"), (2, "b")).withColumn("odd.name", F.lit(7))
    )
    assert to_sorted_rows(appended_df) == [(2, "b", 7)]
    assert to_sorted_rows(table.read()) == [(1, "a", None), (2, "b", 7)]


def test_recent_versions_are_compacted_without_rewriting_older_ones(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_MERGE", 2)
    upsert_table = UpsertTable(spark, f"{tmp_path}/upserts", ["key"])
    append_table = AppendTable(spark, f"{tmp_path}/appends", ["key"])
    for batch_id in range(7):
        batch_df = pairs((0, str(batch_id)), (batch_id + 1, "x"))
        upsert_table.upsert(batch_df)
        append_table.append_new(batch_df)
    other_rows = [(key, "x") for key in range(1, 8)]
    for table, first_row in ((upsert_table, (0, "6")), (append_table, (0, "0"))):
        assert [version.writes for version in table.live_versions()] == [4, 2, 1]
        assert_same_rows(table.read(), [first_row, *other_rows])
        assert_same_rows(spark.read.parquet(table.compact()), [first_row, *other_rows])
        assert len(table.live_versions()) == 1


def test_writer_deletes_only_its_own_superseded_versions(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_MERGE", 2)
    AppendTable(spark, str(tmp_path), ["key"]).append(pairs((0, "earlier run")))
    table = AppendTable(spark, str(tmp_path), ["key"])
    for key in (1, 2):
        table.append(pairs((key, "this run")))
    assert sorted(path.name[-1] for path in tmp_path.glob("version=*")) == [
        "0",
        "2",
        "3",
    ]
    assert table.read().count() == 3


def test_series_lookup_skips_most_rows_in_clustered_table(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = AppendTable(spark, str(tmp_path), SERIES_KEYS, cluster_by=SERIES_KEYS)
    table.append(
        spark.range(0, 600_000, 1, 1).selectExpr(
            "1L AS storeid", "id % 20000 AS itemsku"
        )
    )
    matched_df = table.read(
        matching=create_small_dataframe(spark, [(1, 77)], "storeid long, itemsku long")
    )
    assert matched_df.collect() == [(1, 77)] * 30
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 30 <= scan.metrics().apply("numOutputRows").value() <= 60_000


def test_path_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a")
    initial_fingerprint = storage.compute_path_fingerprint(spark, str(tmp_path))
    assert storage.compute_path_fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "export.csv").write_text("ab")
    assert storage.compute_path_fingerprint(spark, str(tmp_path)) != initial_fingerprint
