"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, web pages or
embeddings.  ``queries`` applies them to whole tables.
"""
