"""Readers and writers for input tables, CSV exports, SKU manifests and output tables."""
