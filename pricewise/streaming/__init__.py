"""Structured Streaming jobs over catalog replies.

Each job reads reply files as a stream, keeps its progress and state in a
checkpoint folder (so a stop and restart neither loses nor repeats work) and
writes to a sink that is idempotent per micro-batch.
"""
