"""Byte-level BPE: encoding, decoding, counting, and packing into training sequences."""
