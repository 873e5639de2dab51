"""Structured Streaming jobs for the historical and realtime topics."""
