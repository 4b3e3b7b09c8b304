"""Readers for the stored logs and the raw message envelopes."""

from tidemark.sources.logs import distinct_messages, read_log

__all__ = ["read_log", "distinct_messages"]
