"""Text corpus preparation for language-model training.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. ``queries`` applies each
to its input table. This subpackage uses the library's shared helpers; nothing else depends on it.
"""
