"""Preparation of text corpora for language-model training.

Each module holds one operator over tables of documents or web pages; the
functions in :mod:`portstar.llm.queries` apply them to a folder of tables.
"""
