"""Spark jobs for movie catalogue analytics, word counts, scaling reports and digit classifiers."""

from reeltally.session import create_session

__version__ = "0.1.0"
__all__ = ["create_session"]
