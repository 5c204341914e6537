"""Column names and settings shared across jobs.

A *panel* is a table of daily stock records. A *series* is one item in one store, and a *snapshot*
is a series on one day. ``dailyboh`` is the closing balance on hand; exactly 0 is out of stock.
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from typing import Any, TypeVar, get_args

from shelfcast.errors import IncompleteOutputError, InputError

Settings = TypeVar("Settings")

SERIES_KEYS = ("storeid", "itemsku")
SNAPSHOT_KEYS = (*SERIES_KEYS, "daydate")

# Default calendar: November 2024, with a five-day hold-out at the end and Thanksgiving holidays.
MONTH_END = date(2024, 11, 30)
TRAINING_CUTOFF = date(2024, 11, 25)
HOLIDAYS = (date(2024, 11, 28), date(2024, 11, 29), date(2024, 11, 30))
BACKTEST_CUTOFFS = (date(2024, 11, 15), date(2024, 11, 20), date(2024, 11, 25))

ROLLING_WINDOWS = (3, 7)
ALERT_HORIZON_DAYS = 3
DRIFT_THRESHOLD = 0.10


@dataclass(frozen=True)
class PanelSettings:
    """Settings for building labelled training and hold-out sets from a panel.

    Attributes:
        series: Key columns that identify a series.
        cutoff: Last day of the training period.
        holidays: Dates on which ``is_holiday`` is 1.
        windows: Window sizes, in rows, of the rolling balance features.
        exclude_always_zero: Whether series that are never in stock are excluded from training.
    """

    series: tuple[str, ...] = SERIES_KEYS
    cutoff: date = TRAINING_CUTOFF
    holidays: tuple[date, ...] = HOLIDAYS
    windows: tuple[int, ...] = ROLLING_WINDOWS
    exclude_always_zero: bool = True

    def __post_init__(self) -> None:
        if "itemsku" not in self.series:
            raise InputError(f"The series key must include itemsku, got {self.series}")
        if not self.windows or min(self.windows) < 1:
            raise InputError(
                f"Rolling windows must be at least one row long, got {self.windows}"
            )


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of the gradient-boosted regression trees. The loss is always squared error.

    Attributes:
        trees: Number of trees. Early stopping is not used.
        learning_rate: Shrinkage applied to each tree after the first.
        max_depth: Maximum tree depth. Each level takes one pass over the training data.
        feature_share: Fraction of features considered at each split.
        min_leaf_rows: Minimum number of training rows per leaf.
        max_bins: Maximum number of candidate thresholds per numeric feature.
        seed: Random seed for feature subsampling.
    """

    trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    feature_share: float = 0.8
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 42


# A small ensemble with a high learning rate, for callers that need a model within seconds.
QUICK_BOOSTING = BoostingSettings(trees=10, learning_rate=0.5, max_depth=4, max_bins=64)


def deserialize_settings(
    settings_cls: type[Settings], data: Mapping[str, Any] | None, source: str
) -> Settings:
    """Build settings from parsed JSON. Missing or null fields raise instead of using defaults."""
    missing_fields = [
        field.name
        for field in fields(settings_cls)
        if (data or {}).get(field.name) is None
    ]
    if missing_fields:
        raise IncompleteOutputError(
            f"{source} lacks the settings: {', '.join(missing_fields)}"
        )

    def parse_value(value: Any, annotation: Any) -> Any:
        if isinstance(value, list):
            return tuple(parse_value(item, get_args(annotation)[0]) for item in value)
        return date.fromisoformat(value) if annotation is date else value

    return settings_cls(
        **{
            field.name: parse_value(data[field.name], field.type)
            for field in fields(settings_cls)
        }
    )
