"""Batch jobs, with one package per subject area.

In each package, the job modules take DataFrames or namespaces, ``queries`` runs them on a
directory of Parquet tables, and ``sql/`` defines their expected results in plain SQL.
"""
