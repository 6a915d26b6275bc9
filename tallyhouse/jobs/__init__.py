"""Batch jobs. Each validates its inputs, runs a plan, writes the result and reports its status.

All jobs are idempotent, so retries after a failure and accidental duplicate runs are safe.
"""
