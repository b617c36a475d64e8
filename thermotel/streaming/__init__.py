"""Structured Streaming jobs over the weather feed and the hotel change log.

No job drops late-arriving rows, and each resumes from its checkpoint on restart.
"""
