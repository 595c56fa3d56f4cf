"""Run operators as restartable Structured Streaming jobs."""
