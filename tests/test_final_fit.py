"""Tests for the saved config needed to reproduce the final fit, which shares cores with the CV folds."""

import json

import pytest

from shelfcast.config import BoostingSettings
from shelfcast.errors import IncompleteOutputError
from shelfcast.model import features
from shelfcast.model.boosting import fit_model, read_model_config
from shelfcast.sources import storage

# With this many rows and so few bins, MLlib samples each partition to compute split thresholds.
ROW_COUNT = 20_000
COARSE_BOOSTING_SETTINGS = BoostingSettings(trees=2, max_depth=2, max_bins=8)


@pytest.fixture(scope="module")
def rows_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("final-fit") / "rows")
    spark.range(ROW_COUNT).selectExpr(
        "id AS row_id",
        "id % 50 AS itemsku",
        "id DIV 50 AS storeid",
        "DATE '2024-11-01' AS daydate",
        "pmod(xxhash64(id), 5000) AS dailyboh",
        "CAST(dailyboh / 200 AS INT) AS days_to_oos",
    ).write.parquet(path)
    return path


def test_read_model_config_raises_when_layout_is_missing(spark, rows_path, tmp_path):
    fit_model(spark.read.parquet(rows_path), COARSE_BOOSTING_SETTINGS).save(
        spark, str(tmp_path)
    )
    model_config = json.loads((tmp_path / "model.json").read_text())
    assert model_config.pop("layout") == {"fits": 1}
    storage.write_document(spark, f"{tmp_path}/model.json", model_config)
    with pytest.raises(IncompleteOutputError, match="fits"):
        read_model_config(spark, str(tmp_path))
