"""Structured Streaming jobs over the increment scan feed."""
