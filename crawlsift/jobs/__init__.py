"""Batch jobs that read input, apply operators and write the results to durable storage."""
