"""Operators on chat data: a table with one row per turn, holding its conversation id, turn number, role and text.

Rows with a null id form one conversation, a null turn number sorts first, and a null role or text is treated as
empty. Other columns are ignored, so their names can't collide.
"""
