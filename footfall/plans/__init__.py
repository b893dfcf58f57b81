"""End-to-end jobs that run analyst-defined tasks and write their result tables."""
