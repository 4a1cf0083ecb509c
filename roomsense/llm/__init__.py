"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents: a general function that
takes and returns DataFrames, and a ``*_job(spark, data_dir)`` that applies it to the
``documents`` table.
"""
