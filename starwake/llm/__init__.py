"""Text corpus preprocessing for language-model training.

Nothing else in the library imports this package. Operators take and return DataFrames; documents
are rows with an integer ``doc_id`` column and a ``text`` column.
"""
