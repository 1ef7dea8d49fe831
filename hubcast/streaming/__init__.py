"""Structured Streaming jobs: submission intake, change ledger, truth snapshots.

Each stream reads its source folder incrementally, keeps its progress in a
checkpoint under the shared work folder and writes either through Spark's
exactly-once file sink or with an idempotent upsert per micro-batch, so a
restarted query neither loses nor doubles rows.
"""
