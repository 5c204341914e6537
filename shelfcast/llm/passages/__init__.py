"""Deduplicate long repeated passages using a sparse suffix array."""

from shelfcast.llm.passages.deduplication import remove_repeated_passages

__all__ = ["remove_repeated_passages"]
