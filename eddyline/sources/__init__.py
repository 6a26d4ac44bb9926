"""Readers and decoders for the raw feeds."""
