"""Preparing text for training: archives, cleaning, deduplication, token files.

Each module holds one operator on a DataFrame with an id and a text column.
"""
