"""Readers for the record mirror, its change feed, landed diffs and stored tables."""
