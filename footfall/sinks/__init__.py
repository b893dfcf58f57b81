"""Idempotent output writers that can be retried after a failure without duplicating rows."""
