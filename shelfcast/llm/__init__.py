"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null
text is treated as empty, null ids sort last, duplicate input rows each produce a result, empty input
produces empty output, and an output column overwrites an input column of the same name.
"""
