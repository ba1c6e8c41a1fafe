"""Readers and writers: tables, server responses, CSV, training shards, event logs and job output."""
