"""Structured Streaming jobs: first-arrival dedup, running customer totals, daily revenue and feature upserts."""
