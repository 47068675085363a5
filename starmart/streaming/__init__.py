"""Structured Streaming jobs over arriving redemption files."""
