"""Removal of near-duplicate documents and of repeated passages."""
