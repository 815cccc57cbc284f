"""Corpus preparation for language-model training: dedup, filtering, mixing, packing and encoding on Spark.

Each module holds one operator that takes a DataFrame and names its id and
text columns, so other columns of the input never matter.  The package must
be importable on the executors, for example through ``--py-files``.
"""
