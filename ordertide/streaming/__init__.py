"""Structured Streaming jobs over landed order records."""

from ordertide.streaming.ingest import start_fact_stream, start_reject_stream

__all__ = ["start_fact_stream", "start_reject_stream"]
