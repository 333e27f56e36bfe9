"""Preparation of text corpora for language-model training.

Each module holds one operator that works on any documents table; ``jobs``
applies them to the stored tables. Nothing outside this package imports it.
"""
