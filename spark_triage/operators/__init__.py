"""Relational operators: counts, detection, retrieval and explanation."""
