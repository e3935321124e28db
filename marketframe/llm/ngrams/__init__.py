"""A corpus-wide n-gram language model, stored in sharded Elias-Fano tries."""

from marketframe.llm.ngrams.model import (
    NgramModel,
    score_texts,
    train_and_score,
    train_model,
)

__all__ = ["NgramModel", "score_texts", "train_and_score", "train_model"]
