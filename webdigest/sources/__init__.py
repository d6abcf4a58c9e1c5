"""Readers for the tables, the object store and the counter topic."""
