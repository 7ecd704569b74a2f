"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to a folder of landed tables.  Nothing else in the package imports this one.
"""
