"""Batch jobs that modify a site's tables. Each can be rerun after an interruption without data loss or duplicates."""
