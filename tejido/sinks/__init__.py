"""Writers for result tables."""

__all__ = []
