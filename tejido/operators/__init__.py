"""Reusable operators: distributed global ordering, sketches and graph algorithms."""

from tejido.operators.ordering import global_positions, rank_with_ties, top_k

__all__ = ["global_positions", "rank_with_ties", "top_k"]
