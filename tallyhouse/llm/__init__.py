"""Operators that prepare text corpora for training language models.

Operators take DataFrames with a ``text`` column. Unless documented otherwise, they preserve every input row, including
duplicates, and add their output columns, replacing any with the same name. Texts are processed in full, nulls are
treated as empty strings and invalid UTF-8 bytes as U+FFFD. ``jobs`` applies the operators to a directory of tables.
When using them directly, call ``batches.limit_arrow_batch_size`` first to reduce memory usage.
"""
