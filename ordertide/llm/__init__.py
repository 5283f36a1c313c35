"""Operators that prepare text, pages and embeddings as training data.

Each module holds one operator with its own general interface; ``jobs`` has
ready-made jobs over an input folder.
"""
