"""Batch ad-click analytics: counts, abuse detection, audiences and payment attribution."""
