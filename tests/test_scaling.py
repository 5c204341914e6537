"""Tests that query plans scale: skewed keys are split, scans are pruned and shuffles are minimal."""

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.config import SERIES_KEYS
from shelfcast.operators import rolling
from shelfcast.operators.labels import add_labels
from shelfcast.operators.ranking import add_running_totals
from shelfcast.operators.snapshots import latest_snapshots
from shelfcast.operators.splits import prepare_panel
from shelfcast.operators.statistics import describe_by_group
from shelfcast.queries.monitoring import error_by_horizon
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import Tables, create_small_dataframe
from tests.comparison import assert_same_rows


def get_query_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def hot_panel(spark):
    """Return a skewed panel in which a third of the rows belong to one series."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS row_id",
        "1L AS storeid",
        "IF(id % 3 = 0, 0, id % 1000) AS itemsku",
        "date_add(DATE '2024-11-01', CAST(id % 29 AS INT)) AS daydate",
        "CAST(id % 11 AS DOUBLE) AS dailyboh",
    )


@pytest.mark.usefixtures("many_tasks")
def test_skew_join_is_applied_between_aggregations(hot_panel, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    totals_df = (
        add_labels(hot_panel)
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("row_id"), F.sum("days_to_oos"))
    )
    totals_df.collect()
    assert "SortMergeJoin(skew=true)" in get_query_plan(totals_df, capsys)


def test_skewed_series_features_are_computed_across_partitions(hot_panel):
    prepared_pdf = (
        prepare_panel(hot_panel).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert (
        prepared_pdf[prepared_pdf.itemsku == 0].task.value_counts(normalize=True).max()
        < 0.3
    )


@pytest.mark.parametrize(
    "kept", ["itemsku > 0", "itemsku >= 0"], ids=["short", "with_hot_series"]
)
def test_prepare_panel_keeps_partition_size_bounded(hot_panel, monkeypatch, kept):
    materialized_df = materialize(hot_panel.where(kept))
    expected = prepare_panel(materialized_df).toArrow().sort_by("row_id")
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 3000, raising=False)
    actual = (
        prepare_panel(materialized_df)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert np.bincount(actual["task"]).max() < 2 * 3000
    assert actual.drop_columns("task").sort_by("row_id") == expected


def test_increasing_partition_count_adds_no_shuffle(hot_panel, monkeypatch, capsys):
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 3000, raising=False)
    plan = get_query_plan(
        prepare_panel(materialize(hot_panel.where("itemsku > 0"))), capsys
    )
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["20"]


def test_duplicates_are_dropped_before_shuffle(hot_panel, capsys):
    plan = get_query_plan(latest_snapshots(hot_panel), capsys)
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )


def test_labels_and_features_share_one_shuffle_and_sort(spark, small_dir, capsys):
    plan = get_query_plan(prepare_panel(Tables(spark, small_dir).inventory), capsys)
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )


def test_outcome_scan_pushes_down_zero_stock_filter_and_prunes_columns(
    spark, small_dir, capsys
):
    plan = get_query_plan(error_by_horizon(spark, small_dir), capsys, "formatted")
    assert re.search(r"PushedFilters: .*\(dailyboh,-0.0\).*\(dailyboh,0.0\)", plan)
    assert "struct<itemsku:bigint,daydate:date,storeid:bigint,dailyboh:double>" in plan


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    sizes = {"hot": 500, "pair": 2, "single": 1, None: 31}
    return {
        name: [rng.randrange(-40, 40) / 4 for _ in range(n)]
        for name, n in sizes.items()
    }


@pytest.fixture
def values(spark, groups):
    rows = [
        (name, *entry) for name, group in groups.items() for entry in enumerate(group)
    ]
    return create_small_dataframe(spark, rows, "name string, place int, value double")


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_match_python_sums(values, groups):
    expected = [
        (name, position, running_total, sum(group))
        for name, group in groups.items()
        for position, running_total in enumerate(accumulate(group))
    ]
    totals_df = add_running_totals(values, ["name"], ["place"], ["value"])
    assert_same_rows(
        totals_df.select("name", "place", "value_so_far", "value_total"), expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_describe_matches_numpy(values, groups):
    quantiles = {"p0": 0.0, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    expected = [
        (
            name,
            len(group),
            np.mean(group),
            np.std(group, ddof=1) if len(group) > 1 else None,
            min(group),
            *np.quantile(group, list(quantiles.values())),
            max(group),
        )
        for name, group in groups.items()
    ]
    assert_same_rows(describe_by_group(values, ["name"], "value", quantiles), expected)


def test_describe_returns_zero_count_for_empty_input(values):
    stats_df = describe_by_group(values.where("value > 99"), [], "value", {"p50": 0.5})
    assert_same_rows(stats_df, [(0, None, None, None, None, None)])
