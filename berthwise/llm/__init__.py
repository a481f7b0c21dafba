"""Operators that prepare text corpora for language-model training.

Each module holds one operator. Operators take a DataFrame with a ``doc_id`` and a ``text``
column (other columns are ignored or passed through, as each docstring says) and return a
DataFrame; ``corpus`` binds them to the stored tables.
"""
