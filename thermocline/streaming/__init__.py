"""Streaming queries and the four-query telemetry application."""
