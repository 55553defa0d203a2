"""Backlog operators: relations, assembly, classification rules, data checks."""
