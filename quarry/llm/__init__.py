"""Operators that prepare training text: filtering, deduplication, search, conversion, scoring and mixing."""
