"""Batch jobs that copy, compact, merge into and archive the stored tables."""
