"""Session analytics: activity summaries, task filters, length statistics and sampling."""
