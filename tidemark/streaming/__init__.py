"""Structured Streaming jobs over the message log, with idempotent micro-batch sinks."""
