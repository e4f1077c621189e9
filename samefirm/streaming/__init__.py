"""Structured Streaming jobs for incoming anchors and pool changes."""
