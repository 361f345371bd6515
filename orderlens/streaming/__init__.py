"""Structured Streaming definitions, idempotent micro-batch sinks and topologies."""
