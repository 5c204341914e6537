"""Model features, training, validation, inspection and run tracking."""
