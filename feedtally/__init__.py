"""Streaming and batch analytics for a filtered feed of social posts."""

__version__ = "0.2.0"
