"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to a folder of tables. Executors import this package, so it has to be installed on
the cluster's nodes (or shipped with ``spark.submit.pyFiles``).
"""
