"""Structured Streaming jobs that keep aggregate tables current as rows arrive."""
