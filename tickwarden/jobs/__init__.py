"""Batch jobs with idempotent writes. Each can be rerun after a failure without producing duplicate rows."""
