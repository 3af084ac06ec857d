"""Incremental batch jobs. Each is idempotent and can be safely interrupted or rerun at any point."""
