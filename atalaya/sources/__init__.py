"""Readers and writers: input tables, topics, archives, stored tables and platform formats."""
