"""Structured Streaming jobs. On restart, each resumes from its checkpoint in the store."""
