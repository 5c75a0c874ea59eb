"""Batch jobs that read persisted input, compose operators and write their output."""
