"""Structured Streaming jobs: incremental fraud scoring, conversation transcripts and machine status."""
