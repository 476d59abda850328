"""Embeddings: nearest-neighbour classification of vectors."""

from tablelearn.plans.embeddings.neighbours import approx_knn_neighbours

__all__ = [
    "approx_knn_neighbours",
]
