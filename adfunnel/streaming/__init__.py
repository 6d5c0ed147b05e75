"""Structured Streaming jobs: ingest of the event topic, continuous fact loads,
watermarked hourly windows and replay removal."""
