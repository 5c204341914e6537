"""Reports on data quality, availability, accuracy, drift and replenishment."""
