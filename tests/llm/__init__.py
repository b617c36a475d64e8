"""Tests that check the corpus operators against brute-force implementations, reference libraries and exact round trips."""
