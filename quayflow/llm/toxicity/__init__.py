"""Toxicity scoring with a bidirectional recurrent network over words and character n-grams."""

from quayflow.llm.toxicity.classifier import Classifier
from quayflow.llm.toxicity.jobs import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

__all__ = ["THRESHOLD", "Classifier", "drop_toxic", "score_toxicity", "train_toxicity"]
