"""Structured Streaming jobs that keep tables up to date.

Offline tills can deliver data days late, so the streams use no watermarks and never drop late rows.
Results don't depend on arrival order, batch sizes or restarts. Each job returns a
``DataStreamWriter``; the caller sets a trigger and starts it.
"""
