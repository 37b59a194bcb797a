"""PII detection using weak supervision, with no manually labeled data.

Regular expressions generate candidate spans and labeling functions vote on them.
Expectation-maximisation estimates each function's accuracy from their agreement, and the resulting
soft labels train the final classifier (Ratner et al., "Data programming", NeurIPS 2016).
"""

from stockwright.llm.pii.operators import (
    find_personal_data,
    redact_personal_data,
    train_span_classifier,
)

__all__ = ["find_personal_data", "redact_personal_data", "train_span_classifier"]
