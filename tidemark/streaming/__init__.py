"""Structured Streaming jobs and utilities for running them, monitoring them and replaying input."""
