"""Structured Streaming forms of the jobs: checkpointed queries, stateful
per-key operators and sinks."""
