"""Readers for the shop's tables, logs, stored tasks and streams."""
