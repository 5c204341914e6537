"""Quality filtering using heuristic rules and an isolation forest over the rule statistics."""

from shelfcast.llm.quality.filtering import (
    QualityModel,
    fit_quality_model,
    judge_quality,
)
from shelfcast.llm.quality.statistics import rule_statistics

__all__ = ["QualityModel", "fit_quality_model", "judge_quality", "rule_statistics"]
