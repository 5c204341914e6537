"""Tests that a feature refresh shuffles stored rows once and writes only the affected series."""

import pytest

from shelfcast.config import PanelSettings
from shelfcast.operators import joins
from shelfcast.plans.merge import FeatureStore
from shelfcast.sources import schemas, versioned
from tests.builders import (
    WORKED_EXAMPLE,
    make_dataframe,
    make_message,
    november_date,
    panel,
    series,
)
from tests.comparison import to_sorted_rows


@pytest.mark.usefixtures("many_tasks")
def test_stored_rows_are_shuffled_and_sorted_once(spark, tmp_path, monkeypatch, capsys):
    store = FeatureStore(spark, str(tmp_path))
    store.initialise(panel(spark, *WORKED_EXAMPLE))
    monkeypatch.setattr(store.table, "upsert", lambda df: df.explain())
    store.apply(
        make_dataframe(spark, [make_message(1, 0, sku=1, day=26, boh=1)], schemas.FEED)
    )
    plan_above_scan = capsys.readouterr().out.split("FileScan")[0]
    assert (plan_above_scan.count("Exchange"), plan_above_scan.count("Sort [")) == (
        1,
        1,
    )


def test_hash_collisions_do_not_refresh_unaffected_series(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    monkeypatch.setattr(versioned, "_BUCKETS", 1)
    inventory = panel(spark, *(series(sku, [4], start=26) for sku in range(500)))
    FeatureStore(spark, str(tmp_path)).initialise(inventory)
    store = FeatureStore(
        spark, str(tmp_path), PanelSettings(holidays=(november_date(26),))
    )
    store.apply(
        make_dataframe(spark, [make_message(1, 0, sku=1, day=26, boh=1)], schemas.FEED)
    )
    assert to_sorted_rows(
        store.table.read().filter("is_holiday = 1").select("itemsku")
    ) == [(1,)]
