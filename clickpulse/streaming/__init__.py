"""Structured Streaming jobs: ingest, live counts, the lenient consumer,
running KPIs and the stateful scaling-decision stream."""
