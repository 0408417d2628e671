"""Spark jobs that turn scraped rental listings into a warehouse and market reports.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations and ``sources``
contains readers and writers. ``plans`` composes them into batch jobs and ``streaming`` into streaming jobs.
"""
