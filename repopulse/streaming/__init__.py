"""Structured Streaming jobs that follow arriving landing files."""
