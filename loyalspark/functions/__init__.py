"""Column-level functions: points, month keys, timestamps, JSON fields, partners."""
