"""Preparing text corpora and embeddings for model training.

Operators take and return DataFrames; ``queries`` applies them to the tables
of a folder. Nothing else in the library imports this package.
"""
