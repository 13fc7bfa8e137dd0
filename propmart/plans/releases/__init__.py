"""Merge releases into stored tables and track changes between releases."""
