"""Reusable relational operators: keep-latest, keyed merges and set differences."""
