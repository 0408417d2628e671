"""Structured Streaming jobs. Each takes a stream and a checkpoint folder, and resumes from its last checkpoint.

Records may arrive days late and must still be processed, so jobs set a watermark only when given a maximum
lateness. ``queries`` runs each job over an inbox or a stored table.
"""
