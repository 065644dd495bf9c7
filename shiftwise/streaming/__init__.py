"""Structured Streaming ingest of the shift export feed."""

from shiftwise.streaming.feed_ingest import ShiftFeedIngest, start_ingest

__all__ = ["ShiftFeedIngest", "start_ingest"]
