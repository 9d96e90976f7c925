"""Batch jobs that read and write warehouse tables. Each job is safe to rerun."""
