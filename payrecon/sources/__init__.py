"""Readers of the stored tables and parsers of raw JSON traffic; table sinks."""
