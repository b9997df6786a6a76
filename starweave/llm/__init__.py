"""Operators for preparing language-model training data at scale.

Each module holds one operator: a function over Spark DataFrames with its own
parameters, and a ``*_job(spark, folder)`` form that applies it to the whole
table it is meant for.
"""
