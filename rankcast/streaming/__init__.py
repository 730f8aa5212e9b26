"""Structured Streaming jobs. Each stores its checkpoint in its output folder and resumes from it."""
