"""Maintenance jobs that keep stored results consistent across runs: reruns, backfills, merges."""
