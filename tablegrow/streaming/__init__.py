"""Structured Streaming jobs: requests served as they arrive, and keys issued across micro-batches."""

from tablegrow.streaming.requests_stream import serve_requests, served_rows
from tablegrow.streaming.rekey_stream import rekey_stream

__all__ = ["serve_requests", "served_rows", "rekey_stream"]
