"""Readers and writers: landed tables, topics, partitioned stores and SQL databases."""
