"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings."""

from duebook.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from duebook.llm.jaccard.shingles import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "similar_pairs",
    "similarity_components",
]
