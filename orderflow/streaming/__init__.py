"""Streaming: incremental pick-up of delivered carrier-feed files."""

from orderflow.streaming.feed_watch import watch_feed_landing

__all__ = ["watch_feed_landing"]
