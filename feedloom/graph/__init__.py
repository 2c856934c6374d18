"""Iterative graph algorithms on edge tables, with lineage truncated after every iteration."""
