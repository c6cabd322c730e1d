"""Structured Streaming jobs: file streams into append sinks with checkpoints."""
