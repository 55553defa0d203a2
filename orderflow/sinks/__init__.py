"""Sinks: versioned table publishing, CSV export and refresh stamps."""

__all__ = []
