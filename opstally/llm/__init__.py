"""Corpus preparation for training language models.

Each module holds one operator over a table of documents, pages,
conversations or vectors.  ``jobs`` holds one function of
(spark, base_dir) per report.
"""
