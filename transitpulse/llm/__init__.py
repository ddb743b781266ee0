"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, where a stored
table is its natural input, a job function taking ``(spark, data_folder)``.
The modules need numpy and pyarrow on the executors.
"""
