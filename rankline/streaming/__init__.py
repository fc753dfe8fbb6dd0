"""Structured Streaming jobs: continuous ingest, upserts and scoring.

Each job reads a table as a file stream, processes every micro-batch with
``foreachBatch`` and merges the result into versioned Parquet tables, so the
final state is the same for any batching and a restart neither loses nor
repeats rows.
"""
