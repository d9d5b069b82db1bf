"""Structured Streaming jobs: topic drain, live gauges, request metrics and
continuous curation. Every job checkpoints, so a restart resumes where the
last committed micro-batch ended."""
