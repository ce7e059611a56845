"""Weakly supervised PII detection and redaction using only built-in Spark functions."""

from duebook.llm.pii.detection import find_personal_data, train_span_classifier
from duebook.llm.pii.labellers import BASE_KINDS, KINDS
from duebook.llm.pii.model import SpanClassifier

__all__ = [
    "BASE_KINDS",
    "KINDS",
    "SpanClassifier",
    "find_personal_data",
    "train_span_classifier",
]
