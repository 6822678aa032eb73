"""Structured Streaming jobs and the incremental loader, restartable from their checkpoints."""
