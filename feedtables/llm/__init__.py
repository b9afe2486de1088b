"""Operators that prepare text corpora for language-model training: tokens, formatting, duplicates, mixing,
secret scans and quality scores. Each module holds one operator on DataFrames and the job that applies it to
the ``documents`` (or ``conversations``) table of a folder."""
