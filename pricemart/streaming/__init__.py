"""Structured Streaming maintenance of the validated set, summaries, stations and bronze."""
