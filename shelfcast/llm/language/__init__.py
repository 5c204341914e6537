"""Compression-based language identification using byte-level language models."""

from shelfcast.llm.language.identification import (
    UNDETERMINED,
    drop_unknown_languages,
    identify_language,
)
from shelfcast.llm.language.training import LanguageModel, fit_language_model

__all__ = [
    "UNDETERMINED",
    "LanguageModel",
    "drop_unknown_languages",
    "fit_language_model",
    "identify_language",
]
