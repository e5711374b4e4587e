"""Ingest keyed JSON messages, train a classifier on census records and score the message log."""

from tidemark.session import build_session, configure

__all__ = ["build_session", "configure"]
