"""Exact similarity joins on containment, edit distance and trigram overlap, implemented as equi-joins.

Each join finds every match without an all-pairs comparison.
"""

from watchmill.operators.similarity.edit_distance import edit_distance_join
from watchmill.operators.similarity.trigrams import trigram_self_join

__all__ = ["edit_distance_join", "trigram_self_join"]
