"""Executor-side helpers for processing file contents in formats that have no built-in Spark expression."""
