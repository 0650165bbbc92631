"""Operators for preparing text corpora: tokens, quality, duplicates, privacy, formatting.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the corpus tables with production settings.
"""
