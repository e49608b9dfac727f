"""Operators that prepare large text collections for training language models.

Each module holds one operator on DataFrames; :mod:`ambientlens.llm.jobs` applies
them to the tables ``documents``, ``labels`` and ``benchmark`` of a folder.
"""
