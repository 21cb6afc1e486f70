"""Structured Streaming jobs that keep facts and KPI tables current as tab rows arrive."""
