"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from a DataFrame of documents (or
chat turns) to a DataFrame.  Operators take the names of the columns they need
and return only an id and their own results, so extra columns of the input
never clash with theirs.  ``jobs`` applies them to the stored tables.
"""
