"""Batch jobs and reports, with one package per domain.

In each package, ``jobs`` contains the jobs that write to a lake, ``queries`` runs each job or
report on a directory of input tables, and ``sql`` provides equivalent DuckDB SQL for the tests.
"""
