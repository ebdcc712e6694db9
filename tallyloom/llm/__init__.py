"""Operators that prepare text corpora and embeddings for training language models.

Every operator takes DataFrames and parameters and returns DataFrames. Work on single
texts runs in Arrow batches inside tasks; grouping, sorting and joining is Spark's.
The ``run_*`` functions apply an operator to the tables of one data folder.
"""
