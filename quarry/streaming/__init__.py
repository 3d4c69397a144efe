"""Structured Streaming: topic sources, batch-keyed sinks and the jobs."""
