"""Structured Streaming support: job lifecycle, watermarks, cross-batch state and replays."""
