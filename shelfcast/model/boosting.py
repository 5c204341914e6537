"""The days-to-stock-out model: gradient-boosted regression trees from MLlib."""

from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import (
    SNAPSHOT_KEYS,
    BoostingSettings,
    PanelSettings,
    deserialize_settings,
)
from shelfcast.errors import IncompleteOutputError
from shelfcast.model.encoding import CategoryEncodings, fit_target_encodings
from shelfcast.model.features import (
    LABEL_COL,
    VECTOR_COL,
    FeatureSet,
    select_features,
    stage_for_training,
)
from shelfcast.sources import storage
from shelfcast.sources.tables import require_columns

# MLlib fits every tree after the first to the gradient of the squared error, which is the residual
# times this factor. Step sizes and gains are rescaled accordingly.
GRADIENT_SCALE = 2


@dataclass(frozen=True)
class TrainingLayout:
    """Partitioning of the training data, based on the number of concurrent ``fits``.

    MLlib samples split thresholds per partition, so reproducing a model requires the same layout.
    """

    fits: int = 1


class ModelConfig(NamedTuple):
    """The configuration needed to build a model's input or retrain it."""

    settings: BoostingSettings
    features: FeatureSet
    panel: PanelSettings
    layout: TrainingLayout


@dataclass(frozen=True)
class StockoutModel:
    """Fitted trees and category encodings, with the ``ModelConfig`` fields used to train them."""

    settings: BoostingSettings
    features: FeatureSet
    panel: PanelSettings
    layout: TrainingLayout
    encodings: CategoryEncodings
    trees: GBTRegressionModel

    def encode(self, df: DataFrame) -> DataFrame:
        """Validate that all feature columns are present and add the category encodings."""
        require_columns(df.columns, self.features.names, "The model's input")
        return self.encodings.encode(df)

    def vectors(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column."""
        return self.features.assemble(self.encode(df)).drop(
            *self.features.encoded_columns
        )

    def score(self, df: DataFrame, output_col: str = "pred") -> DataFrame:
        """Add the raw predicted days to the first stock-out. Values are finite but can be negative."""
        scored_df = self.trees.transform(self.vectors(df))
        return scored_df.withColumn(output_col, scored_df["_pred"]).drop(
            VECTOR_COL, "_pred"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one. A partially written model cannot be loaded."""
        storage.write_document(spark, f"{path}/model.json", {})
        self.trees.write().overwrite().save(trees_folder(path))
        self.encodings.save(path)
        config = {field: asdict(getattr(self, field)) for field in ModelConfig._fields}
        storage.write_document(spark, f"{path}/model.json", config)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StockoutModel":
        """Load a model written by ``save``."""
        config = read_model_config(spark, path)
        trees = GBTRegressionModel.load(trees_folder(path))
        return cls(*config, CategoryEncodings.load(spark, path), trees)


def trees_folder(model_path: str) -> str:
    """Return the directory that holds a saved model's trees in MLlib's native format."""
    return f"{model_path}/trees"


def read_model_config(spark: SparkSession, path: str) -> ModelConfig:
    """Read a saved model's config without loading its trees. Raise if a setting is missing."""
    saved = storage.read_json_document(spark, f"{path}/model.json")
    if not saved:
        raise IncompleteOutputError(f"No finished model at {path}")
    fields = ModelConfig.__annotations__.items()
    return ModelConfig(
        *(
            deserialize_settings(type_, saved.get(name), f"The model at {path}")
            for name, type_ in fields
        )
    )


@dataclass(frozen=True)
class TrainingExamples:
    """Materialized labels and feature vectors that can be reused across fits."""

    features: FeatureSet
    panel: PanelSettings
    layout: TrainingLayout
    encodings: CategoryEncodings
    rows: DataFrame

    def fit(self, settings: BoostingSettings) -> StockoutModel:
        """Fit a model on all training rows."""
        regressor = GBTRegressor(
            featuresCol=VECTOR_COL,
            labelCol=LABEL_COL,
            predictionCol="_pred",
            lossType="squared",
            maxIter=settings.trees,
            stepSize=settings.learning_rate / GRADIENT_SCALE,
            maxDepth=settings.max_depth,
            featureSubsetStrategy=str(float(settings.feature_share)),
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            seed=settings.seed,
        )
        config = ModelConfig(settings, self.features, self.panel, self.layout)
        return StockoutModel(*config, self.encodings, regressor.fit(self.rows))


def build_training_examples(
    train_df: DataFrame,
    features: FeatureSet,
    panel: PanelSettings,
    layout: TrainingLayout = TrainingLayout(),
) -> TrainingExamples:
    """Fit the category encodings on ``train_df`` only, and materialize its feature vectors."""
    require_columns(
        train_df.columns,
        [*features.names, *panel.series, LABEL_COL],
        "The training table",
    )
    encodings = fit_target_encodings(train_df, features.categorical)
    features_df = features.assemble(encodings.encode_training(train_df, panel.series))
    id_columns = [
        name for name in (*SNAPSHOT_KEYS, "row_id") if name in train_df.columns
    ]
    staged_df = stage_for_training(
        features_df.select(*id_columns, LABEL_COL, VECTOR_COL),
        train_df.count(),
        layout.fits,
    )
    return TrainingExamples(features, panel, layout, encodings, staged_df)


def fit_model(
    train_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    features: FeatureSet | None = None,
    panel: PanelSettings = PanelSettings(),
    layout: TrainingLayout = TrainingLayout(),
) -> StockoutModel:
    """Fit a model on rows prepared with ``panel``, using all available features by default."""
    features = features or select_features(train_df.schema)
    return build_training_examples(train_df, features, panel, layout).fit(settings)
