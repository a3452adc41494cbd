"""Structured Streaming jobs that update results as new files arrive."""
