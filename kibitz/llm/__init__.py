"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`kibitz.llm.queries` applies them to stored tables.
"""
