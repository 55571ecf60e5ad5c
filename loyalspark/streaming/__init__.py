"""Structured Streaming versions of the speed layer and the message jobs."""
