"""Relational operators: catalog, naming, conforming, day checks, merges, monitoring."""
