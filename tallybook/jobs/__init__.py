"""Batch job entry points. Each writes to a `Store` and is safe to rerun after an interruption."""
