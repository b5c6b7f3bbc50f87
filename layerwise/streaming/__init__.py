"""Structured Streaming jobs over incoming raw sales files."""
