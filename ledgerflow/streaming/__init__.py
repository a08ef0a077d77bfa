"""Structured Streaming jobs: current-lines table, running period totals,
streamed prediction overwrites.  Every job checkpoints its progress, and every
micro-batch is applied idempotently, so a restart neither loses nor repeats
work."""
