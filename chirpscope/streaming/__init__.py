"""Structured Streaming jobs and the batch-versioned layout of their stored views."""
