"""Structured Streaming jobs that incrementally update silver and gold tables as files arrive."""
