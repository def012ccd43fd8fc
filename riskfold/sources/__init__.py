"""Readers of landed sources and writers of published tables."""
