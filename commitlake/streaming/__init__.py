"""Structured Streaming jobs: container logs and newly landed commit snapshots.

Streams reuse the batch operators unchanged (they are stateless per row) and keep their
progress in a checkpoint location, so a stopped stream resumes without losing or repeating
input.
"""
