"""Structured Streaming jobs: revenue totals as runs arrive and the well writeback."""
