"""Flowers: classify species from flower measurements."""

__all__ = []
