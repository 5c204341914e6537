"""Model registry and champion/challenger promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import BoostingSettings, PanelSettings
from shelfcast.errors import IncompleteOutputError
from shelfcast.functions.predictions import absolute_error
from shelfcast.model.boosting import fit_model
from shelfcast.model.datasets import LabelledSplits, build_labelled_splits
from shelfcast.model.features import FeatureSet
from shelfcast.operators.labels import series_status
from shelfcast.operators.splits import prepare_snapshots
from shelfcast.plans.forecast import Forecaster
from shelfcast.plans.retrain import get_latest_training_window
from shelfcast.plans.train import model_path, save_run
from shelfcast.sources import manifests, storage
from shelfcast.sources.sinks import write_output
from shelfcast.sources.versioned import AppendTable

_SWITCH_PREFIX = "switch="


class ModelRegistry:
    """A folder of ``versions``, each a run with its always-zero lists, and a log of ``switches``.

    Each switch writes one small pointer file that references a completed version. The model and
    lists therefore change atomically, and a failure leaves either the old or the new version active.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.decisions = AppendTable(spark, f"{folder}/decisions", ["challenger"])

    def path(self, version: str) -> str:
        """Return the folder path of a version."""
        return f"{self.folder}/versions/{version}"

    def has(self, version: str) -> bool:
        """Return whether the version has been fully written."""
        return bool(
            storage.read_json_document(
                self.spark, f"{self.path(version)}/_finished.json"
            )
        )

    def train(
        self,
        version: str,
        snapshots: DataFrame,
        splits: LabelledSplits,
        boosting: BoostingSettings = BoostingSettings(),
        features: FeatureSet | None = None,
        settings: PanelSettings = PanelSettings(),
    ) -> None:
        """Train and save a version, with always-zero lists from all snapshots, unless it exists."""
        if self.has(version):
            return
        folder = self.path(version)
        series_keys = settings.series
        save_run(fit_model(splits.train, boosting, features, settings), *splits, folder)
        manifests.save_always_zero(
            storage.materialize(series_status(snapshots, series_keys)),
            folder,
            series_keys,
        )
        storage.write_document(
            self.spark, f"{folder}/_finished.json", {"version": version}
        )

    def load(self, version: str) -> Forecaster:
        """Load a version's model and always-zero lists."""
        folder = self.path(version)
        return Forecaster.load(
            self.spark, model_path(folder), manifests.get_overrides_path(folder)
        )

    def served(self) -> list[str]:
        """Return the history of activated versions, oldest first."""
        switches = (
            storage.read_json_document(self.spark, self._switch(n))
            for n in self._switches()
        )
        return [switch["version"] for switch in switches if switch]

    def in_service(self) -> str:
        """Return the currently active version."""
        served_versions = self.served()
        if not served_versions:
            raise IncompleteOutputError(
                f"No version at {self.folder} has been put into service"
            )
        return served_versions[-1]

    def put_into_service(self, version: str) -> None:
        """Activate a saved version, either as a promotion or as a rollback."""
        if not self.has(version):
            raise IncompleteOutputError(f"No finished version at {self.path(version)}")
        switch_id = max(self._switches(), default=-1) + 1
        storage.write_document(
            self.spark, self._switch(switch_id), {"version": version}
        )

    def _switches(self) -> list[int]:
        return storage.list_numeric_suffixes(
            self.spark, f"{self.folder}/switches", _SWITCH_PREFIX
        )

    def _switch(self, switch_id: int) -> str:
        return f"{self.folder}/switches/{_SWITCH_PREFIX}{switch_id}"


def promote_if_better(
    registry: ModelRegistry, panel: DataFrame, feed: DataFrame
) -> DataFrame:
    """Retrain the active model on the latest window and promote it if its MAE is strictly lower.

    Returns the window's labelled hold-out snapshots with ``champion_pred`` and ``challenger_pred``,
    both MAEs, ``promoted``, and the ``served_pred`` of the version that is active afterwards.

    The decision is recorded before the switch, once per window. A rerun completes an interrupted
    promotion, but never undoes a rollback.
    """
    spark = panel.sparkSession
    champion = registry.in_service()
    champion_model = registry.load(champion).model
    window = get_latest_training_window(panel, feed, champion_model.panel)
    challenger = f"until-{window.end}"
    folder = registry.path(challenger)
    decisions = registry.decisions
    is_current_window = F.col("challenger") == challenger

    if not decisions.exists() or decisions.read().filter(is_current_window).isEmpty():
        settings = window.settings
        splits = build_labelled_splits(
            prepare_snapshots(window.snapshots, settings), settings
        )
        model_config = champion_model.settings, champion_model.features, settings
        registry.train(challenger, window.snapshots, splits, *model_config)
        scored = registry.load(challenger).model.score(
            splits.holdout, "challenger_pred"
        )
        comparison = write_output(
            champion_model.score(scored, "champion_pred"), folder, "trial"
        )
        decisions.append(_build_promotion_decision(comparison, champion, challenger))

    decision = decisions.read().filter(is_current_window).first()
    if decision.promoted and challenger not in registry.served():
        registry.put_into_service(challenger)
    metric_names = ("champion_mae", "challenger_mae")
    metric_cols = {name: F.lit(decision[name]).cast("double") for name in metric_names}
    comparison = spark.read.parquet(f"{folder}/trial").withColumns(metric_cols)
    active_model = registry.load(registry.in_service()).model
    return active_model.score(
        comparison.withColumn("promoted", F.lit(decision.promoted)), "served_pred"
    )


def _build_promotion_decision(
    comparison: DataFrame, champion: str, challenger: str
) -> DataFrame:
    champion_mae, challenger_mae = (
        F.avg(absolute_error(F.col(f"{role}_pred")))
        for role in ("champion", "challenger")
    )
    return comparison.agg(
        F.localtimestamp().alias("decided_at"),
        F.lit(champion).alias("champion"),
        F.lit(challenger).alias("challenger"),
        F.count("*").alias("holdout_rows"),
        champion_mae.alias("champion_mae"),
        challenger_mae.alias("challenger_mae"),
        F.coalesce(challenger_mae < champion_mae, F.lit(False)).alias("promoted"),
    )
