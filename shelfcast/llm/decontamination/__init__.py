"""Benchmark decontamination: looking up test items in a positional index of the corpus."""

from shelfcast.llm.decontamination.index import find_phrases, index_postings
from shelfcast.llm.decontamination.overlap import (
    drop_contaminated,
    measure_contamination,
)

__all__ = [
    "drop_contaminated",
    "find_phrases",
    "index_postings",
    "measure_contamination",
]
