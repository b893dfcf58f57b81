"""Models trained on the logs. Each is evaluated on held-out data."""
