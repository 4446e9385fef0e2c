"""Batch jobs that write to a datamart. Each can be rerun without creating duplicates."""
