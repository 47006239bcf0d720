"""Readers and parsers for each input source."""
