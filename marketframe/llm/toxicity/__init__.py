"""Toxicity scoring with a small convolutional network and per-language thresholds."""

from marketframe.llm.toxicity.jobs import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

__all__ = ["ToxicityModel", "drop_toxic", "score_toxicity", "train_toxicity"]
