"""Readers and writers: input tables, JSON documents, feeds, versioned tables, keyed stores and JDBC."""
