"""Sinks: ordered CSV, JSON Lines and partitioned datasets."""

__all__ = [
]
