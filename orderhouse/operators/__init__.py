"""Reusable DataFrame operators: keys, constraints, group windows, type-2 merges, graphs."""
