"""Structured Streaming jobs.

Each call processes the available data and returns. Checkpoints are stored with the target tables,
so the next call resumes where the previous one stopped, even after a crash.
"""
