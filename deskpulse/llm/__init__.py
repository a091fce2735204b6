"""Preparing text for language-model training: filtering, deduplication, mixing, packing, search.

Each module holds one operator on DataFrames; `queries` applies them to the
tables of a folder with production settings.
"""
