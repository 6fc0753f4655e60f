"""Structured Streaming jobs over arriving check-ins and request-log files."""
