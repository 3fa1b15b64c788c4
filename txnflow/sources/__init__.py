"""Readers and writers: the landing table, the event topic and the reject archive."""
