"""Operators that prepare text, web pages and embeddings for training language models.

Every operator takes and returns DataFrames; ``queries`` applies them to a folder of tables.
"""
