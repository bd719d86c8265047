"""Structured Streaming jobs over arriving dump lines and edit messages."""
