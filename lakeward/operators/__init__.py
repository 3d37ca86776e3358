"""Reusable DataFrame operators: ordering keys, versioning, rules, dimensions, analytics."""
