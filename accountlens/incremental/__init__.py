"""Incremental jobs that update stored tables one delivery at a time, avoiding a full reload."""
