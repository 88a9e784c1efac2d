"""Structured Streaming jobs.

The jobs use no watermarks, because late data must never be dropped. Each job stores its state in the tables it
maintains, with its checkpoint alongside, so it can be restarted at any point and batch replays are idempotent.
"""
