"""Data quality: loading raw logs into clean tables and auditing the rows that reports drop."""
