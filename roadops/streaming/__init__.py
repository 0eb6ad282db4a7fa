"""Structured Streaming forms of the jobs and their replay-safe targets."""
