"""Training limits its partition count because each task builds histograms at every tree level."""

import pytest
from shelfcast.model import features
from tests.comparison import assert_same_rows


@pytest.fixture
def train(spark):
    return spark.range(1000).selectExpr(
        "id AS row_id",
        "id % 50 AS itemsku",
        "id DIV 50 AS storeid",
        "id % 7 AS dailyboh",
        "CAST(id % 7 AS INT) AS days_to_oos",
    )


def get_num_partitions(df):
    return df.rdd.getNumPartitions()


@pytest.mark.parametrize(
    ("rows_for_two", "most_rows", "tasks"),
    [(25, 1000, 8), (3, 1000, 12), (3, 70, 24)],
    ids=["below_a_dozen", "rounded_down", "rounded_up_for_memory"],
)
def test_large_partition_counts_are_rounded_to_multiples_of_12(
    train, monkeypatch, rows_for_two, most_rows, tasks
):
    monkeypatch.setattr(features, "_ROWS_FOR_TWO_TASKS", rows_for_two)
    monkeypatch.setattr(features, "_MAX_ROWS_PER_TASK", most_rows)
    staged_df = features.stage_for_training(train)
    assert get_num_partitions(staged_df) == tasks
    assert_same_rows(staged_df, train)
