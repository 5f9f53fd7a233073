"""Structured Streaming forms of the jobs: running totals, windows, dedup, patterns, ingest.

Every job reads its log as a stream of landed files, keeps its state in the
checkpoint so it resumes after a stop without loss or double counting, and
writes to a sink that is exactly-once under retries (the file sink, or
``foreachBatch`` writes keyed by batch id).
"""
