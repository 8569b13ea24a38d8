"""Operators for preparing language-model training text: scoring, mixing, filtering, de-duplication, packing."""
