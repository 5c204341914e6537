"""Training rows are wide, so target encoding should shuffle them as few times as possible."""

import re

import pytest

from shelfcast.config import SERIES_KEYS
from shelfcast.model.encoding import fit_target_encodings
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows


@pytest.fixture
def train(spark):
    rows = [
        (1, 1, 7, "a", 8),
        (2, 1, 7, "b", 7),
        (3, None, 7, "a", 3),
        (4, 1, 8, None, 2),
    ]
    schema = "mdq int, storeid int, itemsku int, bay string, days_to_oos int"
    return create_small_dataframe(spark, rows, schema)


@pytest.mark.usefixtures("many_tasks")
def test_encoding_sku_and_store_shuffles_training_rows_once(train, capsys):
    encoded_df = fit_target_encodings(train, ["itemsku", "storeid"]).encode_training(
        train, SERIES_KEYS
    )
    encoded_df.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*mdq", capsys.readouterr().out)) == 1
    assert_same_rows(
        encoded_df.select("mdq", "itemsku_encoding", "storeid_encoding"),
        [
            (1, 53 / 11, 52 / 11),
            (2, 53 / 11, 52 / 11),
            (3, 65 / 12, 5.0),
            (4, 5.0, 65 / 12),
        ],
    )


def test_encoding_handles_category_change_within_series(train):
    encoded_df = fit_target_encodings(train, ["bay", "itemsku"]).encode_training(
        train, SERIES_KEYS
    )
    assert_same_rows(
        encoded_df.select("mdq", "itemsku_encoding", "bay_encoding"),
        [
            (1, 53 / 11, 53 / 11),
            (2, 53 / 11, 5.0),
            (3, 65 / 12, 58 / 11),
            (4, 5.0, 5.0),
        ],
    )
