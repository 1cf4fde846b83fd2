"""Operators that turn a document corpus into training data: filters, de-duplication, mixing, tokens, archives."""
