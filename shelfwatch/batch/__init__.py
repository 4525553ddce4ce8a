"""Batch jobs that maintain tables. Each job is safe to rerun after an interruption."""
