"""Toxicity detection: find passages whose words are significantly more likely in toxic documents."""

from shelfcast.llm.toxicity.scoring import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

__all__ = ["ToxicityModel", "fit_toxicity_model", "score_toxicity"]
