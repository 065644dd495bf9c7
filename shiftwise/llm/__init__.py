"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator with its own general interface, and the query
that applies it to the tables of a data folder. Nothing else in the package
imports this subpackage.
"""
