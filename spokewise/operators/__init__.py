"""Reusable DataFrame operators built from Spark's own joins, groups and windows."""
