"""Operators for preparing language-model training data.

Each module holds one operator: it takes DataFrames and returns DataFrames,
reads whole texts, and keeps its intermediate tables in the cluster's shared
folder (``spark.checkpoint.dir``).  Nothing else in the library imports this
subpackage.
"""
