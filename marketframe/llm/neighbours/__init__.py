"""Approximate nearest neighbour search using forests of random-projection trees."""

from marketframe.llm.neighbours.jobs import (
    ForestIndex,
    build_index,
    nearest_neighbours,
    recall,
)

__all__ = ["ForestIndex", "build_index", "nearest_neighbours", "recall"]
