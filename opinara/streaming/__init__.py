"""Structured Streaming jobs over arriving analyses, answers and export files."""
