"""Batch jobs: backfills, merges and the recovery drill."""
