"""Readers and writers: price files, topic tables, messages and stored history."""
