"""Category analytics: rankings by clicks, orders and payments, audiences and basket analysis."""
