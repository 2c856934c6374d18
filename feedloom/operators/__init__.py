"""Reusable DataFrame transforms that tolerate heavily skewed keys."""
