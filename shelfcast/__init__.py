"""Stock-out forecasting on PySpark.

shelfcast uses daily inventory snapshots to predict the days until stock-out for each item and
store, and maintains the supporting tables for planners and model owners.
"""

from shelfcast.config import BoostingSettings, PanelSettings

__all__ = ["BoostingSettings", "PanelSettings"]
