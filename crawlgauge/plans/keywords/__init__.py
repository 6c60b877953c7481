"""Keyword jobs: per-page extraction, importance scoring and trends across crawls."""
