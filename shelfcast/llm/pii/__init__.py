"""Detect and redact PII: well-formed identifiers, and others that appear in similar contexts.

Implemented entirely with built-in Spark functions.
"""

from shelfcast.llm.pii.mentions import DISCOVERED, SEED_KINDS
from shelfcast.llm.pii.redaction import find_personal_data, redact_personal_data

__all__ = ["DISCOVERED", "SEED_KINDS", "find_personal_data", "redact_personal_data"]
