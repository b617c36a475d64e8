"""Exact top-k text search with BM25."""
