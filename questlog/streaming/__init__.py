"""Structured Streaming jobs over raw JSON-lines deliveries.

Every job reads the delivered lines as a file stream, keeps its progress in a checkpoint folder
and writes each micro-batch into its own `batch=<id>` folder with overwrite, so a batch replayed
after a stop replaces its own output instead of adding to it (exactly-once output). Readers of
such a folder take, per key, the version from the latest batch.
"""
