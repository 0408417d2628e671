"""Batch jobs over rental listings, one package per domain.

In each package, ``queries`` holds the entry points, which take a SparkSession and the input data directory.
The other modules implement the logic as DataFrame transformations. The ``.sql`` files are reference queries
that the tests compare job output against.
"""
