"""Readers and writers: CSV deliveries, the message log, tables and saved versions."""
