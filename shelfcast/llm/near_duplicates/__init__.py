"""Near-duplicate detection: SuperMinHash signatures, banding, verification and union-find."""

from shelfcast.llm.near_duplicates.grouping import (
    drop_near_duplicates,
    group_near_duplicates,
)
from shelfcast.llm.near_duplicates.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "group_near_duplicates"]
