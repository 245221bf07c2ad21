"""Structured Streaming jobs: running word counts, per-file traffic, event-time
hourly traffic with a watermark, and preference puts applied once each.

Every job keeps its progress and state in a checkpoint folder and writes its
output through ``foreachBatch`` with writes that are idempotent per batch id,
so a restart after a failure neither loses nor double counts anything.
"""
