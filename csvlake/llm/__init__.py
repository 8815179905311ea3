"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own docstring. Tasks work on Arrow batches
through :mod:`csvlake.llm.words`, which finds and hashes the words of many texts at once.
"""
