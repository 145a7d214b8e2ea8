"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer
``vec_id`` and an ``embedding``. A *word* is a run of characters other than ASCII whitespace.

The rest of the library does not depend on this package.
"""
