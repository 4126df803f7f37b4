"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of documents, web pages or
labels; ``queries`` applies them to the tables of a dataset folder.
"""
