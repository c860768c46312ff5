"""The jobs: analyses, dashboard datasets, measures, profiles and loads.

Each job is a DataFrame function plus a ``*_job`` wrapper of
(spark, data_dir) that reads its tables from a data folder.
"""
