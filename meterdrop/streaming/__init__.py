"""Structured Streaming jobs that keep the catalog and reports current.

Each job reads its input as a stream and, per micro-batch, merges the new
rows into stored tables and recomputes only the folders or scopes the batch
touched, replacing their partitions.  Recomputation is idempotent, so a batch
replayed after a failure leaves the same tables, and the stream's checkpoint
guarantees that no input is skipped.
"""
