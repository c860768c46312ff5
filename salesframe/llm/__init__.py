"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames. Those that judge or
annotate single rows add one struct column, whose name the caller chooses,
and leave all other columns alone; those that relate rows to each other
return the row id with their findings. The ``*_job`` functions take
(spark, data_dir) and read their tables from a data folder.
"""
