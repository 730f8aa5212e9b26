"""Spark jobs for podium forecasting in ranked events."""

__version__ = "0.1.0"
