"""Persistent tables that are updated incrementally in batches. Every operation is idempotent."""
