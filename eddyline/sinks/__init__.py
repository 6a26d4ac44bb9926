"""Sinks for writing job output to tables, topics and servers."""
