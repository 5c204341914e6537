"""Tests for batch job outputs, idempotency and recovery from interruption."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.config import SNAPSHOT_KEYS
from shelfcast.operators.splits import HOLDOUT, TRAIN, prepare_panel, training_rows
from shelfcast.plans import exports, publish
from shelfcast.plans.ingest import ExportStore
from shelfcast.plans.merge import FeatureStore, InventoryStore
from shelfcast.sources import schemas, storage
from shelfcast.sources.manifests import explode_manifests, read_manifests
from shelfcast.sources.tables import Tables, create_small_dataframe
from tests.awkward_tables import LINE_STATUSES
from tests.builders import (
    WORKED_EXAMPLE,
    make_forecast,
    make_dataframe,
    make_message,
    november_date,
    panel,
    series,
)
from tests.comparison import assert_matches_sql, to_sorted_rows

HEADER = "storeid,itemsku,daydate,dailyboh"


def get_part_file_mtimes(directory) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")}


def stop(*_):
    raise InterruptedError


def test_ingest_is_idempotent_merges_schemas_and_quarantines_bad_lines(
    spark, awkward_dir, tmp_path
):
    lines = Tables(spark, awkward_dir).export_lines
    store = ExportStore(spark, str(tmp_path))
    for batch in (lines.filter("file_name = 'a.csv'"), lines, lines):
        store.load(batch)

    statuses = store.line_statuses()
    assert_matches_sql(statuses, awkward_dir, "ingest_export_files")
    first_file_statuses = [
        row[2] for row in to_sorted_rows(statuses.filter("file_name = 'a.csv'"))
    ]
    assert first_file_statuses == [*LINE_STATUSES.values(), "ok"]

    records = store.records.read().filter("line_no <= 4")
    columns = ["file_name", "line_no", "item_desc", "aisle", "`promo.flag`"]
    assert to_sorted_rows(records.select(*columns)) == [
        ("a.csv", 2, "milk", 3, None),
        ("a.csv", 3, 'a "big", loaf', 3, None),
        ("a.csv", 4, None, None, None),
        ("extra.csv", 2, None, None, "+1"),
    ]
    assert (tmp_path / "records/version=0/daydate=2024-10-01").is_dir()
    quarantined = store.quarantine.read().filter("file_name = 'headless.csv'")
    assert to_sorted_rows(quarantined) == [
        ("headless.csv", 2, "10,3,2024-10-01,1", "bad_header")
    ]


def test_headerless_files_are_quarantined_without_changing_schema(spark, tmp_path):
    rows = [
        (f"{n}.csv", line_no, f"{line_no},{n},2024-10-01,0.{n}")
        for n in range(100)
        for line_no in (1, 2)
    ]
    rows += [("good.csv", 1, f"{HEADER},mdq"), ("good.csv", 2, "1,1,2024-10-01,4,2")]
    store = ExportStore(spark, str(tmp_path))
    store.load(
        create_small_dataframe(
            spark, rows, "file_name string, line_no long, raw_text string"
        )
    )
    assert store.records.read().columns == [
        "file_name",
        "line_no",
        *HEADER.split(","),
        "mdq",
    ]
    assert (
        to_sorted_rows(store.quarantine.read().select("reason"))
        == [("bad_header",)] * 100
    )


def make_overlapping_batches(feed):
    """Split the feed into out-of-order batches, with some messages appearing in two of them."""
    return [
        feed.filter("message_id >= 150"),
        feed.limit(0),
        feed.filter("message_id < 250"),
    ]


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    store = InventoryStore(spark, str(tmp_path))
    store.initialise(tables.inventory)
    initial_rows = to_sorted_rows(store.table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_document", stop)
        store.apply(tables.feed)
    assert to_sorted_rows(store.table.read()) == initial_rows

    for batch in make_overlapping_batches(tables.feed):
        store.initialise(tables.inventory)
        store.apply(batch)
    merged = store.table.read().select(
        *SNAPSHOT_KEYS, "source_id", "dailyboh", "salesquantity", "action"
    )
    assert_matches_sql(merged, awkward_dir, "merge_feed_into_panel")
    null_key_ids = {
        row[0]
        for row in to_sorted_rows(tables.feed["message_id", *SNAPSHOT_KEYS])
        if None in row
    }
    assert sorted(
        row.message_id for row in store.quarantine.read().collect()
    ) == sorted(null_key_ids)


def test_small_batches_rewrite_only_affected_partition_and_delete_stale_files(
    spark, tmp_path, capsys
):
    store = InventoryStore(spark, str(tmp_path))
    store.initialise(panel(spark, *WORKED_EXAMPLE))

    def get_mtimes(affected):
        file_mtimes = get_part_file_mtimes(tmp_path / "inventory").items()
        return {
            file: mtime
            for file, mtime in file_mtimes
            if ("2024-11-26" in str(file)) == affected
        }

    unaffected_mtimes = get_mtimes(affected=False)
    for i in range(10):
        store.apply(
            make_dataframe(spark, [make_message(i, i, 1, day=26, boh=i)], schemas.FEED)
        )
    assert (
        get_mtimes(affected=False) == unaffected_mtimes
        and len(get_mtimes(affected=True)) == 2
    )
    table = store.table.read()
    assert table.count() == 39
    assert to_sorted_rows(
        table.filter("action = 'updated'").select("itemsku", "dailyboh")
    ) == [(1, 9.0)]
    table.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    store = FeatureStore(spark, str(tmp_path))
    store.initialise(tables.inventory)
    for batch in make_overlapping_batches(tables.feed):
        store.apply(batch)
    refreshed = store.table.read().select(
        *SNAPSHOT_KEYS, "is_new", "old_days_to_oos", "days_to_oos", "boh_mean_7"
    )
    assert_matches_sql(refreshed, awkward_dir, "refresh_features_after_feed")


def test_correction_is_idempotent_and_rewrites_only_affected_series(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.initialise(panel(spark, *WORKED_EXAMPLE))
    for _ in range(2):
        store.apply(
            make_dataframe(
                spark, [make_message(1, 0, sku=1, day=26, boh=1)], schemas.FEED
            )
        )
    assert len(store.table.live_versions()) == 2
    rewritten = spark.read.parquet(f"{tmp_path}/version=1").orderBy("daydate").collect()
    assert [row.days_to_oos for row in rewritten] == [5, 4, 3, 2, 1, 0]
    assert [row.old_days_to_oos for row in rewritten] == [3, 2, 1, 0, None, None]


@pytest.mark.usefixtures("many_tasks")
def test_export_is_globally_sorted_in_file_name_order(spark, small_dir, tmp_path):
    inventory = Tables(spark, small_dir).inventory
    exports.write_sorted_panel(inventory, f"{tmp_path}/sorted")
    parts = [pq.read_table(file) for file in sorted(get_part_file_mtimes(tmp_path))]
    sort_keys = [
        (r["itemsku"], r["daydate"], r["row_id"])
        for part in parts
        for r in part.to_pylist()
    ]
    assert len(parts) > 1
    assert parts[0].column_names == schemas.INVENTORY.names
    assert sort_keys == to_sorted_rows(inventory.select("itemsku", "daydate", "row_id"))


def test_feature_matrix_export_includes_feature_names(spark, tmp_path):
    train = training_rows(prepare_panel(panel(spark, *WORKED_EXAMPLE)))
    exports.write_feature_matrix(train, str(tmp_path))
    feature_names = json.loads((tmp_path / "feature_names.json").read_text())[
        "features"
    ]
    derived_features = [
        "is_holiday",
        "boh_mean_3",
        "boh_std_3",
        "boh_mean_7",
        "boh_std_7",
    ]
    assert feature_names == [*schemas.RAW_FEATURES, *derived_features]


def test_rerun_overwrites_only_requested_date(spark, tmp_path):
    publish.publish_availability(panel(spark, series(1, [5, 5])), str(tmp_path))
    table = publish.publish_availability(
        panel(spark, series(1, [0, 0])), str(tmp_path), [november_date(24)]
    )
    assert to_sorted_rows(table.select("daydate", "availability")) == [
        (november_date(23), 1.0),
        (november_date(24), 0.0),
    ]


def test_late_arriving_actuals_update_past_weekly_errors(spark, tmp_path):
    forecasts = make_dataframe(
        spark,
        [make_forecast(1, 1, 23, 2.1), make_forecast(2, 2, 23, 9.7)],
        schemas.FORECASTS,
    )
    initial = panel(spark, series(1, [3, 0]), series(2, [5, 5]))
    updated = panel(spark, series(1, [3, 0]), series(2, [5, 5, 5, 5, 0]))
    maes = [
        publish.publish_weekly_errors(forecasts, inventory, str(tmp_path))
        .select("mae")
        .collect()
        for inventory in (initial, updated, updated)
    ]
    assert [row.mae for rows in maes for row in rows] == pytest.approx([1.1, 3.4, 3.4])
    assert len(list(tmp_path.rglob("_commit.json"))) == 2


def test_week_is_deleted_when_correction_removes_its_only_stockout(spark, tmp_path):
    forecasts = make_dataframe(
        spark,
        [make_forecast(1, 1, 23, 2.0), make_forecast(2, 2, 25, 4.0)],
        schemas.FORECASTS,
    )
    initial = panel(spark, series(1, [3, 0]), series(2, [5, 5, 5, 0]))
    corrected = initial.withColumn("dailyboh", F.expr("IF(itemsku = 1, 3, dailyboh)"))
    assert publish.publish_weekly_errors(forecasts, initial, str(tmp_path)).count() == 2
    republished = publish.publish_weekly_errors(forecasts, corrected, str(tmp_path))
    assert to_sorted_rows(republished) == [(1, november_date(25), 1, 3.0, None)]


def test_rescoring_deletes_the_only_alert_for_a_date(spark, tmp_path):
    empty_manifest_items = create_small_dataframe(
        spark, [], "storeid long, itemsku string"
    )
    forecast_rows = [
        make_forecast(1, 1, 23, 1.0),
        make_forecast(2, 1, 23, 20.0, hour=1),
    ]
    for num_forecasts, expected in ((1, 1), (2, 0)):
        forecasts = make_dataframe(
            spark, forecast_rows[:num_forecasts], schemas.FORECASTS
        )
        assert (
            publish.publish_alerts(
                forecasts, empty_manifest_items, str(tmp_path)
            ).count()
            == expected
        )


def test_publishing_alerts_and_retraining_advice_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)

    def run_publish_jobs():
        manifest_items = explode_manifests(tables.manifests)
        alerts = publish.publish_alerts(
            tables.forecasts, manifest_items, f"{tmp_path}/alerts"
        )
        advice = publish.publish_retraining_advice(
            tables.inventory, tables.feed, tables.runs, f"{tmp_path}/advice"
        )
        return to_sorted_rows(alerts), to_sorted_rows(advice)

    first_results = run_publish_jobs()
    assert all(first_results)
    assert run_publish_jobs() == first_results
