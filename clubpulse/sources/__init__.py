"""Readers and writers for the club tables and the request log."""
