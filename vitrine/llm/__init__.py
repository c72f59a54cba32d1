"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``source``) and a query function of (spark, folder) that applies it
to the whole table. Nothing else in the library imports this package.
"""
