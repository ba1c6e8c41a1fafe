"""Baseline models fitted with Spark aggregations."""
