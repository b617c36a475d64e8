"""Operators that turn a table of documents into training data for a language model.

All operators follow the same conventions. Null text is treated as empty. Every input row is processed, including
duplicates and rows with a null id, and empty input gives empty output. ``keep`` lists the input columns to pass through
(default: all). An input column with the same name as an output column is replaced; no other name can collide.

Text is never truncated or skipped because of its length. Tasks process chunks of about 4 MB, and a chunk grows to fit
a longer text. The only limit is memory: tens of bytes per input byte, even if the text is a single word.
"""
