"""Idempotent batch jobs. Each validates its input before writing and logs its steps."""
