"""Structured Streaming: JSON post feed parsing and fault-tolerant sinks."""
