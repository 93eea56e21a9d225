"""Idempotent batch jobs that read one stored layer and write the next."""
