"""Operators that prepare text corpora for training language models.

Each module is one operator: a general function over DataFrames and a job
``(spark, data_dir)`` that applies it to the ``documents`` table. Nothing outside
this subpackage imports it.
"""
