"""Batch jobs and reports, with one package per domain.

In each package, ``queries`` runs the jobs on a directory of source tables, and ``sql`` provides
equivalent DuckDB queries that the tests use as a reference.
"""
