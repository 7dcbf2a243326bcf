"""Structured Streaming jobs: the labelling service and its live reports."""
