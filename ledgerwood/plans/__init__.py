"""Idempotent batch jobs that connect operators to stored inputs and outputs."""
