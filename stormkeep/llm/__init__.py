"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a data folder. Nothing outside this package needs it.
"""
