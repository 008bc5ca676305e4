"""Preparing a text corpus for training language models.

Each module holds one operator on DataFrames of documents, vectors or pages;
``queries`` applies them to a folder of tables. Nothing outside this package
imports it.
"""
