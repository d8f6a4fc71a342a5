"""Structured Streaming jobs: consumers, fan-out, live snapshots and bars."""
