"""Structured Streaming jobs that archive the message stream and maintain live tables."""
