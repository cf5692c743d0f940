"""Structured Streaming jobs: server-log classification, payment routing,
running and windowed counts, and the sinks they write to.

The row-level transforms are plain DataFrame functions, so the same code
serves a batch DataFrame and a streaming one.
"""
