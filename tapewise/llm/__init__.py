"""Operators that turn a large text corpus into training data for language models.

Input tables need an integer ``doc_id`` and a ``text`` column; some operators also use ``lang``
or ``source``. Text is never truncated, and null text is treated as empty.
Nothing else in the library depends on this package.
"""
