"""Idempotent writers whose output stays correct when a task, job or micro-batch is retried."""
