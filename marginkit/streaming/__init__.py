"""Structured Streaming jobs: report figures kept current while delivery lines and ledgers land."""
