"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to the
landed tables.  The rest of the library does not use this subpackage.
"""
