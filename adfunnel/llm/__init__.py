"""Preparing text corpora for training language models.

Each module holds one operator that works on DataFrames of documents or web
pages; ``jobs`` holds the ready-made jobs over whole tables.
"""
