"""Structured Streaming: the runner (checkpoints, triggers, idempotent
``foreachBatch`` sinks), keyed state processors and streaming jobs."""
