"""Structured Streaming jobs: the refresh driven by the change feed, and the
patch tables driven by landing downloads. Each reads its feed with a declared
schema, checkpoints its progress, stops when caught up (``availableNow``) and
resumes from the checkpoint after a stop."""
