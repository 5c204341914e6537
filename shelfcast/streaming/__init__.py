"""Structured Streaming jobs that update result tables incrementally.

The jobs accept arbitrarily late data, so none of them uses a watermark. Results do not depend on
arrival order or micro-batch boundaries.
"""
