"""Operators that prepare a text corpus for training a language model.

They read only the ``doc_id`` and ``text`` columns of their input, so extra columns never collide
with internal column names. Nothing else in the library depends on this subpackage.
"""
