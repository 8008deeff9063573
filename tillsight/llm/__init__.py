"""Text corpus preprocessing for language model training.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. Every operator processes
the full text and treats null as an empty string. Operators that add columns overwrite existing
columns of the same name and preserve all others, regardless of their names.
"""
