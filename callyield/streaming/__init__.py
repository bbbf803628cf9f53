"""Structured Streaming jobs. Each is checkpointed and can be restarted at any point."""
