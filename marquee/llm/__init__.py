"""Operators for preparing training text: quality, duplicates, mixing, tokens, archives and vectors."""
