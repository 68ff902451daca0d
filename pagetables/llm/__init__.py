"""Operators that turn web documents into training data for language models."""
