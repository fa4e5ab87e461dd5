"""Batch jobs that read feeds, apply dataset transformations and write warehouse tables."""
