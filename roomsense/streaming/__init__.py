"""Structured Streaming jobs over landing readings and landed files."""
