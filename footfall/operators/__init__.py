"""General-purpose DataFrame operators that maintain parallelism under data skew."""
