"""Structured Streaming jobs. No watermarks are used, so late messages are never dropped."""
