"""Structured Streaming jobs that keep per-ticket and per-agent facts current
as history, tickets and tasks arrive."""
