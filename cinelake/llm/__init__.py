"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a ``run_*``
function that applies it to the ``documents`` table of a folder.
"""
